"""Determine which license applies to each file in a directory tree.

Headers and license files are matched to templates by cosine similarity of sparse TF-IDF vectors
over word unigrams and bigrams. A file with no declared license inherits from the nearest ancestor
directory that contains license files.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    split,
    try_element_at,
    when,
)

from tailrace.llm.batches import add_text_metrics
from tailrace.llm.joins import skew_aware_join
from tailrace.llm.license_templates import ALL_RIGHTS_RESERVED, build_standard_templates
from tailrace.sources.scratch import materialize

# Identifier propagated by a license file that matches no template.
UNRECOGNISED = "NOASSERTION"

# Prefilter: only passages containing a licensing keyword are compared with the templates.
DEFAULT_KEYWORD_PATTERN = (
    r"licen[sc]|copyright|rights\s+reserved|permission|public\s+domain|redistribut"
    r"|gpl|creative\s+commons|cc[ -]by|cc0"
)

_LICENSE_FILE_PATTERN = r"(?i)^((un)?licen[sc]e|copying)([._-].*)?$"
_SOURCE_FILE_PATTERN = r"(?i)\.(c|cc|cpp|cs|go|h|java|js|json|php|py|rb|rs|sh|ts)$"
_WORD_PATTERN = re.compile(r"[0-9]+(?:\.[0-9]+)*|[^\W\d_]+")
# Split texts into sentences, lines, comment blocks and paragraphs, respectively.
_PASSAGE_BREAK_PATTERNS = (
    re.compile(r"\n|(?<=\w\w\.) "),
    re.compile(r"\n"),
    re.compile(r"\n(?![ \t]*(?:#|//|/?\*|--|;|%))"),
    re.compile(r"\n[^\w\n]*\n"),
)


class LicenseMatcher:
    """Match texts against an inverted index of L2-normalized TF-IDF template vectors.

    Document frequency is counted per license rather than per template.
    """

    def __init__(
        self,
        templates: Iterable[tuple[str, str]] | None = None,
        min_similarity: float = 0.7,
        keyword_pattern: str = DEFAULT_KEYWORD_PATTERN,
    ):
        templates = sorted(
            build_standard_templates() if templates is None else templates
        )
        self.min_similarity = min_similarity
        self.cues = re.compile(f"(?i){keyword_pattern}")
        self.licenses = np.array([name for name, _ in templates], object)
        doc_freq = Counter(
            t for _, t in {(n, t) for n, text in templates for t in _count_terms(text)}
        )
        n_licenses = len(set(self.licenses))
        self._idf = {
            term: math.log(1 + n_licenses / count) for term, count in doc_freq.items()
        }
        # Out-of-vocabulary terms such as names and years should only slightly penalize a match.
        self._unknown_idf = math.log(2)
        postings = defaultdict(list)
        for template_id, (_, text) in enumerate(templates):
            for term, weight in self.vector(text).items():
                postings[term].append((template_id, weight))
        self._postings = {
            t: tuple(map(np.array, zip(*pairs))) for t, pairs in postings.items()
        }

    def vector(self, text: str) -> dict[str, float]:
        weights = {
            term: (1 + math.log(count)) * self._idf.get(term, self._unknown_idf)
            for term, count in _count_terms(text).items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    def match(self, text: str) -> tuple[str | None, float]:
        """Return the license best matching the text or any passage, and its cosine similarity."""
        passages = {
            text,
            *(
                part
                for pattern in _PASSAGE_BREAK_PATTERNS
                for part in pattern.split(text)
            ),
        }
        best_scores = np.zeros(len(self.licenses))
        for passage in filter(self.cues.search, passages):
            scores = np.zeros_like(best_scores)
            for term, weight in self.vector(passage).items():
                if posting := self._postings.get(term):
                    scores[posting[0]] += weight * posting[1]
            np.maximum(best_scores, scores.round(9), out=best_scores)
        for scores in (
            np.where(self.licenses == ALL_RIGHTS_RESERVED, 0, best_scores),
            best_scores,
        ):
            if scores.max(initial=-1) >= self.min_similarity:
                return self.licenses[scores.argmax()], float(scores.max())
        return None, float(best_scores.max(initial=0))


def detect_licenses(
    files: DataFrame, matcher: LicenseMatcher | None = None, text_col: str = "text"
) -> DataFrame:
    """Add the ``declared_license`` found anywhere in each text, and its ``similarity``.

    The license is null if no template reaches the similarity threshold, including for null and
    empty texts. Ties go to the identifier that sorts first. Rows are matched independently, and
    existing columns with these names are overwritten.
    """
    matcher = matcher or LicenseMatcher()

    def match_batch(texts: pa.Array):
        matches = [(None, 0.0)] * len(texts)
        has_keyword = pc.match_substring_regex(texts, matcher.cues.pattern)
        for i in pc.indices_nonzero(has_keyword).to_pylist():
            matches[i] = matcher.match(texts[i].as_py())
        return list(zip(*matches))

    return add_text_metrics(
        files, text_col, match_batch, "declared_license string, similarity double"
    )


def resolve_licenses(
    files: DataFrame,
    matcher: LicenseMatcher | None = None,
    *,
    id_col: str = "doc_id",
    path_col: str = "path",
    text_col: str = "text",
) -> DataFrame:
    """Return each file's id, ``path``, declared license, effective ``license`` and its origin.

    ``inherited_from`` is the directory whose license files (LICENSE, COPYING, etc.) supplied the
    license. Multiple licenses in a directory are joined with ``AND``. An unrecognized license file
    yields ``NOASSERTION``, which overrides ancestor directories like any other license.

    Paths are slash-separated, and empty or "." segments are skipped. A file with a null or empty
    path neither inherits nor propagates a license. Duplicate rows are preserved, other columns are
    ignored, and empty input produces an empty result.
    """
    texts = files.select(
        col(id_col).alias("id"),
        col(path_col).cast("string").alias("path"),
        col(text_col).alias("text"),
    )
    segments = F.filter(split("path", "/"), lambda segment: ~segment.isin("", "."))
    filename = try_element_at(segments, lit(-1))
    # A directory is an array of path segments starting with "" for the root, so an empty array
    # means the file has no directory.
    directory = F.slice(array_prepend(segments, ""), 1, size(segments))
    scanned = materialize(
        detect_licenses(texts, matcher)
        .drop("text")
        .withColumn("directory", coalesce(directory, array()))
        .withColumn(
            "is_license_file",
            filename.rlike(_LICENSE_FILE_PATTERN)
            & ~filename.rlike(_SOURCE_FILE_PATTERN),
        )
    )
    file_license = coalesce(
        "declared_license", when(col("is_license_file"), UNRECOGNISED)
    )
    licensed_dirs = (
        scanned.filter("is_license_file")
        .groupBy(col("directory").alias("ancestor"))
        .agg(
            array_join(sort_array(collect_set(file_license)), " AND ").alias(
                "inherited"
            )
        )
    )
    directories = materialize(
        scanned.groupBy("directory").agg(F.count("*").alias("n_files"))
    )
    return skew_aware_join(
        scanned,
        _find_nearest_licensed_ancestors(directories, licensed_dirs),
        "directory",
    ).select(
        col("id").alias(id_col),
        "path",
        "declared_license",
        "similarity",
        coalesce(file_license, "inherited").alias("license"),
        when(file_license.isNull(), col("inherited_from")).alias("inherited_from"),
    )


def _find_nearest_licensed_ancestors(
    directories: DataFrame, licensed_dirs: DataFrame
) -> DataFrame:
    """Return each directory's inherited license, joining ancestors per directory, not per file."""
    depth = explode(sequence(lit(0), size("directory")))
    ancestor_pairs = directories.withColumn("depth", depth).withColumn(
        "ancestor", F.slice("directory", 1, col("depth"))
    )
    # The root is an ancestor of every directory, which makes it a hot join key.
    ancestor_counts = ancestor_pairs.groupBy("ancestor").agg(
        F.count("*").alias("n_rows")
    )
    ancestors = materialize(ancestor_counts.join(licensed_dirs, "ancestor", "left"))
    licensed_depth = when(col("inherited").isNotNull(), col("depth"))
    ancestor_path = concat(array_join("ancestor", "/"), lit("/"))
    return materialize(
        skew_aware_join(ancestor_pairs, ancestors, "ancestor")
        .groupBy("directory", col("n_files").alias("n_rows"))
        .agg(
            max_by("inherited", licensed_depth).alias("inherited"),
            max_by(ancestor_path, licensed_depth).alias("inherited_from"),
        )
    )


def _count_terms(text: str) -> Counter:
    words = _WORD_PATTERN.findall(text.lower().replace("licence", "license"))
    return Counter([*words, *map(" ".join, zip(words, words[1:]))])
