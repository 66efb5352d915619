"""Toxic clause grammar, composed from five weighted finite-state transducers over word classes.

The first two tag a word as the head of an insult or a threat, the next two down-weight heads under
negation or in reported speech, and the last accepts clauses with one head and checks for a target.
So "you are an idiot" scores high, while "you are not an idiot" and "kill the process" score low.
"""

from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from math import prod

import ahocorasick
import regex

from lapledger.llm.transducers import Arc, Transducer, Weights

SLUR = "slur"
VIOLENCE = "violence"
WORD = "word"
QUOTE = "quote"
PAUSE = "pause"
INSULT = "insult"
THREAT = "threat"
PERSON = "person"
INTENT = "intent"
NEGATOR = "negator"
REPORTER = "reporter"
STRESS = "stress"
FILLER = "filler"

# Closed word classes for English, German, French and Spanish.
FUNCTION_WORDS = {
    PERSON: "you you're your yours yourself yourselves u he he's she she's him her they they're them "
    "du dich dir euch tu toi te vous tú usted eres",
    INTENT: "will i'll we'll gonna going should shall must want hope deserve deserves "
    "werde werden vais allons voy vamos",
    NEGATOR: "not no never nobody isn't aren't ain't wasn't weren't don't doesn't won't wouldn't can't cannot "
    "nicht kein keine nie pas jamais nunca",
    REPORTER: "said says wrote writes called calls told shouted claimed quoted according "
    "sagte nannte dit traité dijo llamó",
    STRESS: "such so total totally complete completely absolute utter fucking bloody",
    FILLER: "a an the is are am was were be to really ein eine un une una",
    PAUSE: ", but however aber mais pero",
    QUOTE: '" “ ” „ « »',
}
WORD_CLASSES = {
    word: word_class
    for word_class, words in FUNCTION_WORDS.items()
    for word in words.split()
}

# Terms and their initial weights. A trailing * matches any suffix.
SLURS = {
    **dict.fromkeys(
        "idiot* moron* imbecil* cretin* asshole* bastard* bitch* dumbass* scum* loser*".split(),
        0.9,
    ),
    **dict.fromkeys(
        "stupid dumb pathetic worthless disgusting jerk fool trash garbage clown pig freak".split(),
        0.8,
    ),
    **dict.fromkeys(
        "arschloch dummkopf abschaum connard* salaud* abruti* imbécil* estúpid* gilipollas".split(),
        0.9,
    ),
}
VIOLENT_VERBS = dict.fromkeys(
    "kill murder shoot stab strangle hurt punch töten umbringen tuer matar".split(), 0.9
)
# Initial multiplier that each trait applies to a clause's weight.
TRAITS = {
    "stressed": 0.99,
    "unstressed": 0.95,
    "announced": 0.99,
    "unannounced": 0.5,
    "negated": 0.15,
    "reported": 0.3,
    "untargeted insult": 0.6,
    "untargeted threat": 0.1,
}
# Scope in content words: forward for intent markers and negators, in both directions for targets.
SCOPE_WORDS = 4

LETTERS_PATTERN = r"[\p{L}\p{M}]+"
NEGATED_WORDS_PATTERN = rf"(?:^|\s)(?:{FUNCTION_WORDS[NEGATOR].replace(' ', '|')})(?: {LETTERS_PATTERN}){{1,{SCOPE_WORDS}}}"
_TOKEN_PATTERN = regex.compile(rf"{LETTERS_PATTERN}(?:'{LETTERS_PATTERN})?|[,\"“”„«»]")
# A clause ends at a sentence or line boundary, except inside a quotation.
_CLAUSE_PATTERN = regex.compile(
    r'(?:[^.!?;\n"“„«]++|["“„«][^\n"“”«»]{0,1000}+["“”»]|["“„«])++'
)
_HEADS, _TARGETED = (INSULT, THREAT), "targeted"
_ALPHABET = (SLUR, VIOLENCE, WORD, *_HEADS, *FUNCTION_WORDS)


def _insult_arcs(stressed: bool, symbol: str) -> Iterator[Arc]:
    yield Arc(symbol in (STRESS, SLUR) or (stressed and symbol == FILLER), symbol)
    if symbol == SLUR:
        yield Arc(True, INSULT, ("stressed" if stressed else "unstressed",))


def _threat_arcs(scope: int, symbol: str) -> Iterator[Arc]:
    yield Arc(_advance_scope(scope, symbol, INTENT), symbol)
    if symbol == VIOLENCE:
        yield Arc(0, THREAT, ("announced" if scope else "unannounced",))


def _negation_arcs(scope: int, symbol: str) -> Iterator[Arc]:
    yield Arc(
        _advance_scope(scope, symbol, NEGATOR),
        symbol,
        ("negated",) if scope and symbol in _HEADS else (),
    )


def _reported_speech_arcs(voice: str, symbol: str) -> Iterator[Arc]:
    transitions = {
        ("own", REPORTER): "indirect",
        ("indirect", PAUSE): "own",
        ("own", QUOTE): "quoted",
        ("indirect", QUOTE): "quoted",
        ("quoted", QUOTE): "own",
    }
    yield Arc(
        transitions.get((voice, symbol), voice),
        symbol,
        ("reported",) if voice != "own" and symbol in _HEADS else (),
    )


def _target_arcs(state: tuple[str | None, int], symbol: str) -> Iterator[Arc]:
    """Yield target-detection arcs. The scope tracks the last person until the head is read, then the head."""
    head, scope = state
    if symbol in _HEADS:
        if head is None:
            yield Arc((_TARGETED, 0) if scope else (symbol, SCOPE_WORDS), symbol)
    elif symbol == PERSON and (scope or head is None):
        yield Arc((_TARGETED, 0) if head else (None, SCOPE_WORDS), symbol)
    else:
        yield Arc((head, max(scope - (symbol == WORD), 0)), symbol)


def _clause_final_weights(state: tuple[str | None, int]) -> Weights | None:
    head, _ = state
    return head and (() if head == _TARGETED else (f"untargeted {head}",))


def _advance_scope(scope: int, symbol: str, trigger: str) -> int:
    if symbol == trigger:
        return SCOPE_WORDS
    return 0 if symbol == PAUSE else max(scope - (symbol not in (FILLER, STRESS)), 0)


def build_clause_grammar() -> Transducer:
    """Compose the five transducers into a single clause grammar."""
    transducers = [
        Transducer(_ALPHABET, False, _insult_arcs),
        Transducer(_ALPHABET, 0, _threat_arcs),
        Transducer(_ALPHABET, 0, _negation_arcs),
        Transducer(_ALPHABET, "own", _reported_speech_arcs),
        Transducer(_ALPHABET, (None, 0), _target_arcs, _clause_final_weights),
    ]
    return reduce(Transducer.compose, transducers)


class Lexicon:
    """Aho-Corasick matcher that finds ``terms`` (whole words and stems) in lowercase text in a single scan."""

    def __init__(self, terms: Iterable[str]):
        self._matcher = ahocorasick.Automaton()
        for term in terms:
            stem = term.removesuffix("*")
            self._matcher.add_word(
                stem, (len(stem), [*self._matcher.get(stem, (0, []))[1], term])
            )
        self._matcher.make_automaton()

    def terms_in(self, text: str) -> Iterator[str]:
        """Yield every term occurrence, ordered by end position."""
        for end, (length, terms) in self._matcher.iter(text):
            if length > end or not text[end - length].isalpha():
                yield from (
                    term
                    for term in terms
                    if term[-1] == "*" or not text[end + 1 : end + 2].isalpha()
                )


class ClauseMatcher:
    """Matches clauses against ``grammar``, skipping those without a lexicon term, which it would reject."""

    def __init__(self, grammar: Transducer, weights: Mapping[str, float]):
        self._grammar, self._weights = grammar, weights
        self._lexicon = Lexicon(name for name in weights if name not in TRAITS)

    def clauses(self, text: str) -> Iterator[dict]:
        """Yield the span, ``pattern`` (head term followed by traits) and ``weight`` of each matched clause."""
        for clause in (
            _CLAUSE_PATTERN.finditer(text)
            if any(self._lexicon.terms_in(text.lower()))
            else ()
        ):
            if any(
                self._lexicon.terms_in(
                    clause_text := clause[0].lower().replace("’", "'")
                )
            ):
                if pattern := self._grammar.best_path(
                    map(self._classify, _TOKEN_PATTERN.findall(clause_text)),
                    self._weights,
                ):
                    weight = prod(map(self._weights.get, pattern))
                    yield {
                        "start": clause.start(),
                        "stop": clause.end(),
                        "pattern": pattern,
                        "weight": weight,
                    }

    def _classify(self, word: str) -> tuple[str, Weights]:
        if word in WORD_CLASSES or not (terms := list(self._lexicon.terms_in(word))):
            return WORD_CLASSES.get(word, WORD), ()
        term = max(terms, key=self._weights.get)
        return VIOLENCE if term in VIOLENT_VERBS else SLUR, (term,)
