"""A weighted finite-state grammar for detecting abusive language, composed of five transducers.

Each transducer reads a sentence's token kinds and emits a kind and a weight per token. Composition
feeds one transducer's output into the next and multiplies their weights. Wherever the full cascade
emits ``ABUSE``, the product is the weight of that match in its clause.
"""

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from enum import IntEnum
from functools import reduce


class TokenKind(IntEnum):
    WORD = 0
    LINK = 1
    INSULT = 2
    VIOLENCE = 3
    INTENT = 4
    TARGET = 5
    # A target that may also precede its verb, as in "je vais te tuer".
    OBJECT = 6
    NEGATION = 7
    REPORT = 8
    QUOTE = 9
    PAUSE = 10
    STOP = 11
    # Only emitted by transducers, never assigned to an input token.
    ABUSE = 12


# Words and punctuation for each token kind, in English, German, French and Spanish. LINK tokens
# are filler words that do not end the scope of a target, intent or negation.
GRAMMAR_WORDS = {
    TokenKind.LINK: """
        a an the is are am was were be being to so such very really just all of complete total
        absolute utter damn bloody little big going gonna ein eine bist seid sind ist un une es
        êtes est espèce de una eres sois
    """,
    TokenKind.VIOLENCE: """
        kill murder stab shoot strangle choke hurt punch slap torture rape lynch behead töte töten
        umbringen erschieße tuer tue frapper matar mataré golpear
    """,
    TokenKind.INTENT: "will i'll we'll shall want wanna should werde werden vais allons voy vamos",
    TokenKind.TARGET: "you you're youre your yourself u ur y'all him her them du tu toi tú usted",
    TokenKind.OBJECT: "dich dir euch te vous",
    TokenKind.NEGATION: """
        not no never nobody hardly isn't aren't wasn't weren't don't doesn't didn't won't wouldn't
        ain't nicht kein keine nie niemals pas jamais nunca
    """,
    TokenKind.REPORT: """
        said says told wrote writes called calls calling claimed shouted yelled posted quoted
        alleged reported sagte nannte schrieb dit écrit traité dijo llamó escribió
    """,
    TokenKind.QUOTE: '"',
    TokenKind.PAUSE: ", ; : but aber sondern mais pero sino",
    TokenKind.STOP: ". ! ?",
}

_TARGET_KINDS = (TokenKind.TARGET, TokenKind.OBJECT)
_TARGETED_WEIGHT = 2.0
_THREAT, _INTENDED_THREAT = 0.75, 3.0
# Minimum weight of a threat that is neither negated nor in reported speech.
INTENTIONAL_THREAT_WEIGHT = _THREAT
# Small enough that even a severe insult scores as harmless when negated or in reported speech.
_NEGATED, _REPORTED = 0.05, 0.1
# Weights of the first, second and third consecutive insult. Any further ones get zero weight.
_CONSECUTIVE_INSULT_WEIGHTS = (1.0, 1.0, 0.5)


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer. ``step`` maps (state, kind) to (next state, output, weight)."""

    start: Hashable
    step: Callable[[Hashable, TokenKind], tuple[Hashable, TokenKind, float]]

    def compose(self, other: "Transducer") -> "Transducer":
        def step(states, kind):
            first_state, intermediate_kind, first_weight = self.step(states[0], kind)
            second_state, output_kind, second_weight = other.step(
                states[1], intermediate_kind
            )
            return (
                (first_state, second_state),
                output_kind,
                first_weight * second_weight,
            )

        return Transducer((self.start, other.start), step)

    def compile(self) -> "Grammar":
        """Build the transition table for all reachable states."""
        states, arcs = [self.start], []
        for state in states:
            transitions = [
                self.step(state, kind) for kind in TokenKind if kind != TokenKind.ABUSE
            ]
            states += dict.fromkeys(
                next_state
                for next_state, _, _ in transitions
                if next_state not in states
            )
            arcs.append(
                [
                    (states.index(s), w if out == TokenKind.ABUSE else 0.0)
                    for s, out, w in transitions
                ]
            )
        return Grammar(arcs)


@dataclass(frozen=True)
class Grammar:
    """A transition table from (state, kind) to (next state, weight of any match ending there)."""

    arcs: list[list[tuple[int, float]]]

    def weigh(self, kinds: Iterable[int]) -> list[float]:
        """Return the weight of the match ending at each token of a line, or 0 if there is none."""
        state, weights = 0, []
        for kind in kinds:
            state, weight = self.arcs[state][kind]
            weights.append(weight)
        return weights


def _target_transition(aimed: bool, kind: TokenKind):
    """Upweight an insult that follows its target, for example after "you are such a"."""
    in_scope = aimed and kind in (TokenKind.LINK, TokenKind.NEGATION, TokenKind.INSULT)
    return (
        in_scope or kind in _TARGET_KINDS,
        kind,
        _TARGETED_WEIGHT if aimed and kind == TokenKind.INSULT else 1.0,
    )


def _insult_transition(in_a_row: int, kind: TokenKind):
    if kind != TokenKind.INSULT:
        return 0, kind, 1.0
    if in_a_row == len(_CONSECUTIVE_INSULT_WEIGHTS):
        return in_a_row, TokenKind.ABUSE, 0.0
    return in_a_row + 1, TokenKind.ABUSE, _CONSECUTIVE_INSULT_WEIGHTS[in_a_row]


def _threat_transition(state: tuple[bool, TokenKind | None], kind: TokenKind):
    """Match a violent verb as a threat only if it has a target; upweight it after an intent."""
    has_intent, prev_kind = state
    target_follows_verb = prev_kind == TokenKind.VIOLENCE and kind in _TARGET_KINDS
    if target_follows_verb or (
        prev_kind == TokenKind.OBJECT and kind == TokenKind.VIOLENCE
    ):
        return (
            (False, None),
            TokenKind.ABUSE,
            _INTENDED_THREAT if has_intent else _THREAT,
        )
    if kind == TokenKind.INTENT:
        return (
            (True, prev_kind if prev_kind == TokenKind.OBJECT else None),
            TokenKind.LINK,
            1.0,
        )
    if kind in (TokenKind.VIOLENCE, TokenKind.OBJECT):
        return (has_intent, kind), TokenKind.LINK, 1.0
    return (
        state if kind in (TokenKind.LINK, TokenKind.NEGATION) else (False, None),
        kind,
        1.0,
    )


def _negation_transition(negated: bool, kind: TokenKind):
    in_scope = negated and kind in (TokenKind.LINK, TokenKind.ABUSE)
    return in_scope or kind == TokenKind.NEGATION, kind, _NEGATED if negated else 1.0


def _reported_speech_transition(state: tuple[bool, bool], kind: TokenKind):
    """Downweight tokens inside quotes, and from a reporting verb to the end of its sentence."""
    quoted, reported = state
    next_reported = kind == TokenKind.REPORT or (reported and kind != TokenKind.STOP)
    weight = _REPORTED if quoted or reported else 1.0
    return (quoted != (kind == TokenKind.QUOTE), next_reported), kind, weight


CASCADE = (
    Transducer(False, _target_transition),
    Transducer(0, _insult_transition),
    Transducer((False, None), _threat_transition),
    Transducer(False, _negation_transition),
    Transducer((False, False), _reported_speech_transition),
)


def compile_abuse_grammar() -> Grammar:
    return reduce(Transducer.compose, CASCADE).compile()
