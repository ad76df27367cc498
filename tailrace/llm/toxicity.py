"""Toxicity scoring based on clauses matched by a weighted grammar.

A match's weight is the grammar weight of its clause (see ``grammar``) times the severity of its
insult. Matches are treated as independent causes of toxicity: given a total weight w per passage, a
text is toxic with probability 1 - exp(-w). To stop padding from diluting the score, the worst
passage is used instead if it still scores higher after multiplying its non-toxic probability by the
number of passages. A threat that is neither negated nor reported speech keeps its full weight
regardless of text length.

Severities are initialized from a short English seed list. Training on labelled documents adjusts
them and adds insults and insulting word stems in any language.
"""

import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, struct, when, xxhash64

from tailrace.llm.batches import (
    NON_ASCII,
    ByteSet,
    add_text_metrics,
    split_batches,
    index_in,
    sanitize_text,
    tokenize,
)
from tailrace.llm.grammar import (
    GRAMMAR_WORDS,
    INTENTIONAL_THREAT_WEIGHT,
    Grammar,
    TokenKind,
    compile_abuse_grammar,
)
from tailrace.llm.near_copies import weight_near_duplicates
from tailrace.llm.sampling import sample_training_examples
from tailrace.operators.ranking import first_per_group
from tailrace.sources.scratch import materialized

# Common English insults, each with a default severity of 1 before training.
SEED_INSULTS = """
    arsehole asshole bastard bitch braindead buffoon clown coward creep cretin degenerate dickhead
    dimwit disgusting dumb dumbass filth fool freak idiot idiotic idiots imbecile jackass jerk
    loser losers lowlife moron moronic morons nitwit parasite pathetic prick scum scumbag slut
    stupid trash twat ugly vermin vile wanker whore worthless
""".split()

# Match weights are normalized by text length, measured in passages of this many words.
PASSAGE_WORDS = 200

_STEM_LENGTHS = range(4, 9)
_STEM_WILDCARD = "*"
_WORD_BYTES = ByteSet(
    (string.ascii_lowercase + string.digits + "'").encode() + NON_ASCII
)
_PUNCTUATION_BYTES = ByteSet(b'",;:.!?\n')
_WORD_CATEGORIES = {
    word: kind for kind, words in GRAMMAR_WORDS.items() for word in words.split()
}
_WORD_CATEGORIES["\n"] = TokenKind.STOP
# Typographic punctuation patterns and their ASCII replacements.
_TYPOGRAPHY_REPLACEMENTS = {"[“”„«»]": '"', "[‘’]": "'", "[…–—]": ",", "[¡¿\xa0]": " "}

# Minimum ratio of a candidate term's frequency in toxic documents to that in clean documents.
_MIN_LIFT = 4
# Log-likelihood penalty per unit of severity, which keeps spurious terms out of the lexicon.
_REGULARIZATION_STRENGTH = 1.0
_MIN_SEVERITY = 0.05
# Baseline weight for every document, so a toxic label without matches has nonzero likelihood.
_BACKGROUND_RATE = 0.01
_FIT_STEPS, _FIT_DAMPING = 300, 0.15


@dataclass(frozen=True)
class ToxicityModel:
    # Severity by lowercase word or stem, such as "idiot*". A word's total severity is its own plus
    # that of every matching stem.
    severities: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_INSULTS, 1)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` for the full text, ``n_clauses`` (clauses with a match) and ``worst_clause``.

    ``worst_clause`` is the standalone score of the most toxic clause. Null and empty texts score 0,
    rows are scored independently, and existing columns with these names are overwritten.
    """
    grammar = compile_abuse_grammar()
    terms = pa.array(list(model.severities), pa.string())
    severities = np.array([*model.severities.values(), 0.0])

    def score_batch(texts: pa.Array):
        tokens = _TokenizedTexts(texts)
        term_ids = tokens.entries(terms)
        positions, weights = tokens.matches(grammar, (term_ids >= 0).any(axis=1))
        is_threat = tokens.kind[positions] != TokenKind.WORD
        weights *= np.where(
            is_threat, 1, severities[term_ids[tokens.word[positions]]].sum(axis=1)
        )
        clause_breaks = np.flatnonzero(
            (tokens.kind == TokenKind.PAUSE) | (tokens.kind == TokenKind.STOP)
        )
        clause_keys, clause_indices = np.unique(
            tokens.owner[positions] << 32 | np.searchsorted(clause_breaks, positions),
            return_inverse=True,
        )
        clause_weights = np.bincount(clause_indices, weights)
        max_clause_weights = np.zeros(len(texts))
        np.maximum.at(max_clause_weights, clause_keys >> 32, clause_weights)
        doc_weights = (
            np.bincount(clause_keys >> 32, clause_weights, len(texts)) / tokens.passages
        )
        doc_weights = np.maximum(
            doc_weights,
            tokens.worst_passages(positions, weights) - np.log(tokens.passages),
        )
        is_intentional = is_threat & (weights >= INTENTIONAL_THREAT_WEIGHT)
        np.maximum.at(
            doc_weights,
            tokens.owner[positions[is_intentional]],
            weights[is_intentional],
        )
        n_clauses = np.bincount(clause_keys >> 32, minlength=len(texts))
        return 1 - np.exp(-doc_weights), n_clauses, 1 - np.exp(-max_clause_weights)

    return add_text_metrics(
        docs, text_col, score_batch, "score double, n_clauses long, worst_clause double"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float, text_col: str = "text"
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    packed_df = docs.select(struct("*").alias("row"), docs[text_col].alias("text"))
    return (
        score_toxicity(packed_df, model)
        .filter(col("score") < threshold)
        .select("row.*")
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    docs_per_label: int = 10_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit severities by penalized likelihood on at most ``docs_per_label`` documents per label.

    Labels other than 0 and 1, and labels without a matching document, are ignored. Rows are
    deduplicated by id and by text, and count as toxic if any duplicate is. If either class is
    missing, the default seed model is returned. Near-duplicates with the same label share a total
    sample weight of one. Every word and stem overrepresented in toxic documents is fitted.
    """
    label = col(label_col).try_cast("int")
    valid_labels_df = labels.filter(label.isin(0, 1)).select(
        col(id_col).alias("id"), label.alias("toxic")
    )
    sample = sample_training_examples(valid_labels_df, "toxic", "id", docs_per_label)
    if len(sample.population) < 2:
        return ToxicityModel()
    # Clean documents are usually downsampled more heavily, so upweight them to compensate.
    clean_weight, toxic_weight = (
        max(sample.population[y] / docs_per_label, 1) for y in (0, 1)
    )
    texts_df = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    sampled_df = texts_df.join(broadcast(sample.rows), "id")
    examples_df = (
        first_per_group(sampled_df, ["id"], [desc("toxic"), xxhash64("text")])
        .groupBy(sanitize_text("text").alias("text"))
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    with materialized(docs.sparkSession, examples_df) as examples_df:
        examples_df = weight_near_duplicates(examples_df, "toxic")
        lexicon = {*SEED_INSULTS, *_select_candidate_terms(examples_df)}
        # The first pass treats every candidate as an insult, which misparses some clauses.
        # The second pass rematches and refits using only the retained terms.
        for _ in range(2):
            terms = sorted(lexicon)
            term_weights = _compute_term_weights(examples_df, terms).toArrow()
            lexicon = _fit_severities(term_weights, terms, clean_weight / toxic_weight)
    return ToxicityModel(lexicon)


class _TokenizedTexts:
    """Word and punctuation tokens for a batch of texts, each tagged with its ``TokenKind``."""

    def __init__(self, texts: pa.Array):
        texts = pc.utf8_lower(texts)
        if pc.any(
            pc.match_substring_regex(texts, "|".join(_TYPOGRAPHY_REPLACEMENTS))
        ).as_py():
            for pattern, replacement in _TYPOGRAPHY_REPLACEMENTS.items():
                texts = pc.replace_substring_regex(texts, pattern, replacement)
        tokens = tokenize(texts, _WORD_BYTES, _PUNCTUATION_BYTES)
        self.word, vocabulary = tokens.encode()
        self.spellings = pc.ascii_trim(vocabulary, "'").cast(pa.string())
        kinds = np.array([*_WORD_CATEGORIES.values(), TokenKind.WORD], np.int8)
        self.spelling_kind = kinds[
            index_in(self.spellings, pa.array(list(_WORD_CATEGORIES)))
        ]
        self.kind = self.spelling_kind[self.word]
        self.owner = tokens.owners()
        self.bounds = tokens.bounds
        self.passages = _estimate_passage_count(
            tokens.count_where(self.kind < TokenKind.QUOTE)
        )

    def entries(self, terms: pa.Array) -> np.ndarray:
        """Return the index in ``terms`` of each distinct token and its stems, or -1 if absent."""
        is_stem = pc.ends_with(terms, _STEM_WILDCARD)
        stems = pc.if_else(is_stem, pc.utf8_slice_codeunits(terms, 0, -1), None)
        term_ids = np.full((len(self.spellings), 1 + len(_STEM_LENGTHS)), -1)
        term_ids[:, 0] = index_in(self.spellings, terms)

        def truncate(words: pa.Array, length: int) -> pa.Array:
            return pc.utf8_slice_codeunits(words, 0, length)

        min_length = _STEM_LENGTHS[0]
        candidate_ids = np.flatnonzero(
            index_in(truncate(self.spellings, min_length), truncate(stems, min_length))
            >= 0
        )
        words = self.spellings.take(candidate_ids)
        for column, length in enumerate(_STEM_LENGTHS, 1):
            is_longer = pc.utf8_length(words).to_numpy() > length
            term_ids[candidate_ids, column] = np.where(
                is_longer, index_in(truncate(words, length), stems), -1
            )
        term_ids[self.spelling_kind != TokenKind.WORD] = -1
        return term_ids

    def matches(
        self, grammar: Grammar, is_insult: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return match end positions and weights, skipping lines without insult or violence tokens.

        A quote left unclosed on its line, such as an inch mark, is treated as a pause.
        """
        kinds = np.where(is_insult[self.word], np.int8(TokenKind.INSULT), self.kind)
        newline_id = pc.index(self.spellings, "\n").as_py()
        line_bounds = np.union1d(self.bounds, np.flatnonzero(self.word == newline_id))
        trigger_positions = np.flatnonzero(
            (kinds == TokenKind.INSULT) | (kinds == TokenKind.VIOLENCE)
        )
        weights = np.zeros(len(kinds))
        for line_idx in np.unique(
            np.searchsorted(line_bounds, trigger_positions, side="right")
        ):
            line_slice = slice(line_bounds[line_idx - 1], line_bounds[line_idx])
            quotes = line_slice.start + np.flatnonzero(
                kinds[line_slice] == TokenKind.QUOTE
            )
            if len(quotes) % 2:
                kinds[quotes[-1]] = TokenKind.PAUSE
            weights[line_slice] = grammar.weigh(kinds[line_slice].tolist())
        return (positions := np.flatnonzero(weights)), weights[positions]

    def worst_passages(self, positions: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the standalone weight of each text's worst ``PASSAGE_WORDS``-word sliding window."""
        position_keys = self.owner[positions] << 32 | np.searchsorted(
            np.flatnonzero(self.kind < TokenKind.QUOTE), positions
        )
        prefix_sums = np.append(0, np.cumsum(weights))
        window_sums = (
            prefix_sums[1:]
            - prefix_sums[
                np.searchsorted(
                    position_keys, position_keys - PASSAGE_WORDS, side="right"
                )
            ]
        )
        max_weights = np.zeros(len(self.passages))
        np.maximum.at(max_weights, self.owner[positions], window_sums.round(8))
        return max_weights / _estimate_passage_count(PASSAGE_WORDS)


def _estimate_passage_count(n_words: int | np.ndarray) -> float | np.ndarray:
    return 1 + n_words / PASSAGE_WORDS


def _select_candidate_terms(examples_df: DataFrame) -> list[str]:
    """Return words and stems that occur in more than one toxic document and meet ``_MIN_LIFT``."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, chunk_bytes=2**21):
            tokens = _TokenizedTexts(chunk["text"])
            is_plain_word = tokens.kind == TokenKind.WORD
            doc_indices, word_ids = _deduplicate_pairs(
                tokens.owner[is_plain_word], tokens.word[is_plain_word]
            )
            sample_weights = chunk["share"].to_numpy()
            is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)
            word_lengths = pc.utf8_length(tokens.spellings).to_numpy()[word_ids]
            terms_by_length = {0: tokens.spellings}
            for length in _STEM_LENGTHS:
                stems = pc.utf8_slice_codeunits(tokens.spellings, 0, length)
                terms_by_length[length] = pc.binary_join_element_wise(
                    stems, _STEM_WILDCARD, ""
                )
            for length, terms in terms_by_length.items():
                encoded_terms = terms.dictionary_encode()
                is_longer = word_lengths > length
                term_ids = encoded_terms.indices.to_numpy()[word_ids[is_longer]]
                term_doc_indices, term_ids = _deduplicate_pairs(
                    doc_indices[is_longer], term_ids
                )
                n_terms = len(encoded_terms.dictionary)
                counts = {
                    "entry": encoded_terms.dictionary,
                    "toxic": np.bincount(
                        term_ids, (sample_weights * is_toxic)[term_doc_indices], n_terms
                    ).astype(float),
                    "clean": np.bincount(
                        term_ids,
                        (sample_weights * ~is_toxic)[term_doc_indices],
                        n_terms,
                    ).astype(float),
                }
                yield pa.record_batch(counts).filter(
                    counts["toxic"] + counts["clean"] > 0
                )

    toxic, clean = col("toxic"), col("clean")
    class_sizes = (F.sum(when(label, col("share"))) for label in (toxic, ~toxic))
    # Round the summed weights so that results do not depend on floating-point summation order.
    n_toxic, n_clean = examples_df.agg(*map(F.round, class_sizes)).first()
    if not n_toxic or not n_clean:
        return []
    candidates_df = (
        examples_df.mapInArrow(count_terms, "entry string, toxic double, clean double")
        .groupBy("entry")
        .agg(*(F.round(F.sum(label), 8).alias(label) for label in ("toxic", "clean")))
        .filter((toxic > 1) & (toxic * n_clean >= _MIN_LIFT * clean * n_toxic))
    )
    return candidates_df.select("entry").toArrow()["entry"].to_pylist()


def _deduplicate_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique_counts(first << 32 | second).values, 2**32)


def _compute_term_weights(examples_df: DataFrame, terms: list[str]) -> DataFrame:
    """Sum the grammar ``weight`` by term (``entry``) and toxic ``doc``, pooling all clean documents.

    ``counted`` is the same sum with each document scaled by its sample weight (``share``).
    """
    grammar = compile_abuse_grammar()
    lexicon = pa.array(terms)

    def match_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            tokens = _TokenizedTexts(chunk["text"])
            term_ids = tokens.entries(lexicon)
            positions, weights = tokens.matches(grammar, (term_ids >= 0).any(axis=1))
            match_indices, columns = np.nonzero(term_ids[tokens.word[positions]] >= 0)
            doc_indices = tokens.owner[positions[match_indices]]
            yield pa.record_batch(
                {
                    "doc": chunk["doc"].take(doc_indices),
                    "entry": term_ids[tokens.word[positions[match_indices]], columns],
                    "weight": weights[match_indices] / tokens.passages[doc_indices],
                    "share": chunk["share"].take(doc_indices),
                }
            )

    doc_key = when(col("toxic"), xxhash64("text"))
    weight = col("weight")
    return (
        examples_df.select(doc_key.alias("doc"), "text", "share")
        .mapInArrow(match_terms, "doc long, entry long, weight double, share double")
        .groupBy("doc", "entry")
        .agg(
            F.sum(weight).alias("weight"), F.sum(weight * col("share")).alias("counted")
        )
    )


def _fit_severities(
    term_weights: pa.Table, terms: list[str], clean_weight: float
) -> dict:
    """Fit severities by multiplicative updates until the toxic and clean/penalty gradients balance."""
    seed_prior = np.isin(terms, SEED_INSULTS).astype(float)
    clean_rows = term_weights.filter(pc.field("doc").is_null())
    toxic_rows = term_weights.drop_null()
    clean_exposure = np.bincount(
        clean_rows["entry"].to_numpy(),
        clean_rows["counted"].to_numpy(),
        len(seed_prior),
    )
    negative_grad = clean_weight * clean_exposure + _REGULARIZATION_STRENGTH
    doc_indices = np.unique_inverse(toxic_rows["doc"].to_numpy()).inverse_indices
    term_ids, weights, scaled_weights = (
        toxic_rows[name].to_numpy() for name in ("entry", "weight", "counted")
    )
    severities = np.maximum(seed_prior, _MIN_SEVERITY)
    for _ in range(_FIT_STEPS):
        doc_weights = _BACKGROUND_RATE + np.bincount(
            doc_indices, weights * severities[term_ids]
        )
        odds_clean = np.exp(-doc_weights) / -np.expm1(-doc_weights)
        positive_grad = np.bincount(
            term_ids, scaled_weights * odds_clean[doc_indices], len(seed_prior)
        )
        positive_grad = (
            positive_grad + _REGULARIZATION_STRENGTH * seed_prior / severities
        )
        severities = np.maximum(
            severities
            * (positive_grad / negative_grad).clip(0.01, 100) ** _FIT_DAMPING,
            1e-4,
        )
    return {
        term: severity
        for term, severity in zip(terms, severities.round(6).tolist())
        if severity >= _MIN_SEVERITY
    }
