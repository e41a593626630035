"""Toxicity scores that see through disguised spelling."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from math import log
from operator import add

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.store import stored

#: Labelled documents that a model is fitted on, at most.
FIT_DOCS = 20_000
#: Rows added at the mean rate to each word's own labels.
_SMOOTHING = 10
_LEAST_RISK = 0.2
_STEMS = (4, 5, 6)
#: Letters that a sign may stand for in disguised spelling.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c", "*": "aeiou",
}
_FILLERS = frozenset(".-_*~#%&$ ")
_KNOWN_WORDS = 300_000
#: Latin, Greek and Cyrillic letters lie below this code.
_LETTERS_END = 0x530
#: Texts whose letters are counted together.
_TEXTS = 200
#: Neighbouring short words that may spell one word, at most.
_SPACED = 40
_PLAIN = re.compile(r"[^\W\d_]+")
_TRIPLE = re.compile(r"(.)\1\1")
_REPEAT = re.compile(r"(.)\1{2,}")
_BREAK = re.compile(r"[^\w@$!|+€(*]|_")
_FILLING = re.compile(r"([._~#%&-])[._~#%&-]+")
#: Neighbouring words of at most three signs, which may be one word spaced out.
_SHORT_WORDS = re.compile(r"(?<!\S)\S{1,3}(?:\s+\S{1,3})+(?!\S)")
#: One letter for all signs that may stand for each other; fillers fall away.
_SHAPES = str.maketrans({"l": "i"} | {s: "i" if "i" in x else x for s, x in LOOKALIKES.items() if s != "*"} | dict.fromkeys(".-_~#%&,;:?\"'", ""))


def words_of(text: str) -> set[str]:
    """The distinct runs of letters in a text, in lower case."""
    return set(_PLAIN.findall(text.lower()))


def _features(word: str) -> list[str]:
    """The word itself and its stems, which end in an asterisk."""
    return [word, *(f"{word[:n]}*" for n in _STEMS if len(word) >= n)]


def _head(text: str) -> str:
    """The first three letters of a word's shape, repeats counted once."""
    return "".join(letter for letter, _ in groupby(text.translate(_SHAPES)))[:3]


@dataclass(frozen=True)
class ToxicityModel:
    """Risk per telling word or stem, and how often letters follow each other."""

    base: float
    risks: dict[str, float]
    letters: dict[str, int]

    def _step(self, before: str, letter: str) -> float:
        """Log probability of a letter after the two before it."""
        return log((self.letters.get(before + letter, 0) + 0.1) / (self.letters.get(before, 0) + 5))

    def restore(self, disguised: str) -> str:
        """The likeliest plain spelling of a disguised word.

        Every sign opens a lattice of letters that it may stand for; fillers and
        repeats may also stand for nothing, and any sign may end a word. The
        Viterbi path through it under the letter model wins. A path's state is
        its last two letters.
        """
        paths = {"  ": (0.0, "")}
        for sign in disguised.lower():
            letters = (sign if sign.isalpha() else "") + LOOKALIKES.get(sign, "")
            ahead: dict[str, tuple[float, str]] = {}

            def offer(state: str, score: float, text: str) -> None:
                if state not in ahead or ahead[state][0] < score:
                    ahead[state] = (score, text)

            for state, (score, text) in paths.items():
                for letter in letters:
                    offer(state[1] + letter, score + self._step(state, letter), text + letter)
                if not sign.isalnum() and state != "  ":
                    offer("  ", score + self._step(state, " "), text + " ")
                if sign in _FILLERS or not letters or state[1] in letters:
                    offer(state, score - 2, text)
            paths = ahead
        return max((score + self._step(state, " "), text) for state, (score, text) in paths.items())[1]

    @cached_property
    def _starts(self) -> set[str]:
        """The first letters of all telling words and stems, as many as the shortest stem has."""
        return {f.rstrip("*")[: _STEMS[0]] for f in self.risks}

    @cached_property
    def heads(self) -> set[str]:
        return {_head(f.rstrip("*")) for f in self.risks}

    @cached_property
    def _reach(self) -> int:
        """Signs in which any telling word ends, also with a filler or repeat after each letter."""
        return 2 * max(map(len, self.risks), default=0) + 2

    def _risk_of(self, word: str) -> float:
        if word[: _STEMS[0]] not in self._starts:
            return 0.0
        return max((self.risks.get(f, 0.0) for f in _features(word)), default=0.0)

    def word_risk(self, word: str) -> float:
        """Risk of a word as it stands in a text, punctuation and disguise included.

        A disguised word may begin wherever the word or a part of it does. From
        each such place where a telling word may begin, as much is decoded as that can take.
        """
        risk = max(map(self._risk_of, _PLAIN.findall(word.lower())), default=0.0)
        core = word.strip(".,;:?\"'()[]{}<>")
        if core.isalpha() and not _TRIPLE.search(core):
            return risk
        short = _FILLING.sub(r"\1", _REPEAT.sub(r"\1\1", core))
        for start in [0, *(m.end() for m in _BREAK.finditer(short))]:
            part = short[start : start + self._reach]
            head = _head(part)
            if head in self.heads or "*" in head:
                risk = max([risk, *map(self._risk_of, self.restore(part).split())])
        return risk

    def spaced_risk(self, words: list[str]) -> float:
        """Risk of what neighbouring words spell when spaces need not end a word."""
        restored = self.restore(_REPEAT.sub(r"\1\1", " ".join(words)))
        return max(map(self._risk_of, restored.split()), default=0.0)


class TextScorer(dict):
    """Scores texts by their most telling word, keeping the risks of words seen."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model
        self.whole = {f for f in model.risks if not f.endswith("*")}

    def __missing__(self, word: str) -> float:
        risk = self.model.word_risk(word)
        if len(self) < _KNOWN_WORDS:
            self[word] = risk
        return risk

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic; the mean rate if no word tells more."""
        text = text or ""
        risk = max(map(self.__getitem__, text.split()), default=0.0)
        return max(risk, self._spaced(text.lower()), self.model.base)

    def _spaced(self, text: str) -> float:
        """Risk of words that added spaces hide, decoded only where a telling word may begin."""
        risk = 0.0
        for run in _SHORT_WORDS.findall(text):
            words, head = run.split(), ""
            for i in range(len(words) - 1, -1, -1):
                head = _head(words[i] + head)
                if head in self.model.heads or "*" in head:
                    risk = max(risk, self.model.spaced_risk(words[i : i + _SPACED]))
        words = _PLAIN.findall(text)
        if not self.whole.isdisjoint(map(add, words, words[1:])):
            risk = max([risk, *(self.model.spaced_risk([a, b]) for a, b in zip(words, words[1:]) if a + b in self.whole)])
        return risk


def _copy_key(text: str) -> int:
    """The least hash of a text's three-word runs, mostly equal for near copies."""
    words = text.lower().split()
    runs = map(" ".join, zip(words, words[1:], words[2:]))
    return min(map(xxhash.xxh3_64_intdigest, runs), default=xxhash.xxh3_64_intdigest(text)) >> 1


def _copy_keys(text: Column) -> Column:
    @F.pandas_udf("long")
    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([_copy_key(t) for t in batch], dtype="int64")

    return keys(text)


def _letter_runs(text: str) -> dict[str, int]:
    """How often each run of three letters occurs; a word has two spaces before it and one after.

    Runs with letters beyond the Latin, Greek and Cyrillic ones are left out.
    """
    signs = np.frombuffer(text.lower().encode("utf-32-le"), dtype="<u4")
    letter = np.array([c.isalpha() for c in map(chr, range(_LETTERS_END))] + [True])
    signs = np.minimum(signs, _LETTERS_END)
    # Other signs become spaces, two for each stretch.
    line = np.concatenate([[0], np.where(letter[signs], signs.astype("i8"), 0), [0]])
    gap = line == 0
    line = np.repeat(line, np.where(gap, np.where(np.concatenate([[False], gap[:-1]]), 0, 2), 1))
    a, b, c = line[:-2], line[1:-1], line[2:]
    # A word's last letter and both spaces are no run of it.
    used = ((b > 0) | (c > 0)) & (np.maximum(np.maximum(a, b), c) < _LETTERS_END)
    runs, counts = np.unique(((a * _LETTERS_END + b) * _LETTERS_END + c)[used], return_counts=True)
    letters = [np.char.mod("%c", np.where(x == 0, 32, x)) for x in (runs // _LETTERS_END**2, runs // _LETTERS_END % _LETTERS_END, runs % _LETTERS_END)]
    return dict(zip(np.char.add(np.char.add(letters[0], letters[1]), letters[2]).tolist(), counts.tolist()))


def count_letters(docs: DataFrame) -> dict[str, int]:
    """Runs of three letters in all texts, and of the two before the last, with their counts."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, int] = {}
        for batch in batches:
            for i in range(0, len(batch), _TEXTS):
                for run, n in _letter_runs("\n".join(batch["text"][i : i + _TEXTS])).items():
                    total[run] = total.get(run, 0) + n
        yield pd.DataFrame({"run": list(total), "n": list(total.values())}, columns=["run", "n"]).astype({"run": "object", "n": "int64"})

    texts = docs.select("text").where("text IS NOT NULL")
    runs = texts.mapInPandas(counted, "run string, n long").groupBy("run").agg(F.sum("n").alias("n")).collect()
    letters: dict[str, int] = {}
    for run, n in runs:
        letters[run] = n
        letters[run[:2]] = letters.get(run[:2], 0) + n
    return letters


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_docs: int = FIT_DOCS) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``toxic``).

    At most ``most_docs`` labelled documents are used, chosen by a hash of their
    id, and near copies among them once. Words are counted on the executors; the
    driver gets the words and stems whose risk is well above the mean. How letters
    follow each other is counted over all ``docs``. Of these words, those count that are among the commonest in
    some toxic document; others only happen to stand beside them. Rows with a
    null id, label or text are passed over. Without labels every text scores 0.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most_docs)
    )
    sample = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    sample = stored(sample.select("text", "toxic", _copy_keys(F.col("text")).alias("key")).groupBy("key", "toxic").agg(F.min("text").alias("text")), "toxicity-sample")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, list[int]] = {"": [0, 0]}
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                for feature in {"", *(f for w in words_of(text) for f in _features(w))}:
                    seen.setdefault(feature, [0, 0])[toxic] += 1
        yield pd.DataFrame([(f, *n) for f, n in seen.items()], columns=["feature", "clean", "toxic"])

    totals = (
        sample.mapInPandas(counted, "feature string, clean long, toxic long")
        .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    least = _LEAST_RISK * _SMOOTHING / 2
    rows = totals.where((F.col("feature") == "") | (F.col("toxic") * (1 / _LEAST_RISK) >= F.greatest(F.lit(least), F.col("clean") + F.col("toxic")))).collect()
    clean, toxic = next(((r["clean"], r["toxic"]) for r in rows if not r["feature"]), (0, 0))
    base = toxic / max(1, clean + toxic)
    risks = {
        r["feature"]: risk for r in rows if r["feature"]
        and (risk := (r["toxic"] + base * _SMOOTHING) / (r["toxic"] + r["clean"] + _SMOOTHING)) >= max(_LEAST_RISK, base)
    }
    common = {r["feature"]: r["toxic"] for r in rows if r["feature"] in risks}

    def leading(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: set[str] = set()
        for batch in batches:
            for text in batch["text"]:
                counts = {f: common[f] for w in words_of(text) for f in _features(w) if f in common}
                found.update(f for f, n in counts.items() if n * 2 >= max(counts.values()))
        yield pd.DataFrame({"feature": sorted(found)}, dtype="object")

    kept = {r["feature"] for r in sample.where("toxic = 1").mapInPandas(leading, "feature string").distinct().collect()}
    risks = {f: risk for f, risk in risks.items() if f in kept}
    return ToxicityModel(base, risks, count_letters(docs))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that each text is toxic; null counts as empty."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = TextScorer(model)
        for batch in batches:
            yield pd.Series([scorer.score(t) for t in batch], dtype="float64")

    return scored(text)
