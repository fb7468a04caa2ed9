"""Scoring texts for toxicity with a learned lexicon that also catches misspelt terms.

The lexicon holds whole words and stems that labelled toxic texts have far more
often than clean ones. A word that is not in it is run through a Levenshtein
automaton intersected with a trie of the lexicon's longer words, which finds
terms at one edit's distance. How much a hit counts is learned too: from the
share of toxic texts among the labelled ones that hold the same word, the same
term or any misspelt one.

Hits are weighed in a window of the words around them. A hit that stands in
quotation marks or beside a reporting verb counts for less, as the text may
report abuse instead of committing it. A text scores as its worst window.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled texts that the lexicon is learned from, chosen by a hash of their id; more are left out.
LABELLED_ROWS = 20_000
LEXICON_SIZE = 2_000
STEM_LENGTHS = (4, 5, 6, 7, 8)
#: Terms of fewer letters are matched exactly: too many other words are one edit away.
FUZZY_FROM = 5
WINDOW = 8
#: What a quoted hit counts for against an unquoted one, before labelled texts say otherwise.
QUOTED = 0.4
#: What a misspelt insult counts for before labelled texts say otherwise. Learned terms, whose neighbours are often ordinary words, start at the share that misspelt terms have as a whole.
MISSPELT_INSULT = 0.7
#: Written words that a worker remembers, and states of its automaton; both are dropped when there are more.
REMEMBERED, STATES = 100_000, 20_000
#: Insults that are known without labels.
KNOWN_TERMS = "idiot moron loser stupid worthless pathetic disgusting scumbag bastard dumbass retard trottel arschloch schlampe connard salope imbécile gilipollas cabrón estúpido".split()
REPORTING = set("said says quote quoted wrote called calls sagte schrieb nannte dit écrit appelé dijo escribió llamó".split())
OPENING, CLOSING = "\"“„«‘", "\"”“»’"
WORD = re.compile(r"\w+")


class MisspellingFinder:
    """Finds lexicon words at one edit from a word.

    A state is the set of (trie node, edits made) that the letters so far can
    reach. States and their successors are worked out when first needed, so a
    word then costs one lookup a letter, and most end at the second or third.
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, str] = {}
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.ends[node] = term
        self.letters = set("".join(terms))
        self.states: dict[frozenset, dict] = {}
        self.start = self._state({(0, 0)})

    def _state(self, reached: set[tuple[int, int]]) -> dict | None:
        reached |= {(child, 1) for node, edits in reached if edits == 0 for child in self.children[node].values()}
        if not reached:
            return None
        key = frozenset(reached)
        if key not in self.states:
            self.states[key] = {"reached": key, "term": min((self.ends[n] for n, e in key if n in self.ends), default=None)}
        return self.states[key]

    def _after(self, state: dict, letter: str) -> dict | None:
        reached = set()
        for node, edits in state["reached"]:
            if letter in self.children[node]:
                reached.add((self.children[node][letter], edits))
            if edits == 0:
                reached.add((node, 1))
                reached |= {(child, 1) for child in self.children[node].values()}
        return self._state(reached)

    def find(self, word: str) -> str | None:
        if len(self.states) >= STATES:
            self.states.clear()
            self.start = self._state({(0, 0)})
        state = self.start
        for letter in word:
            letter = letter if letter in self.letters else " "
            if letter not in state:
                state[letter] = self._after(state, letter)
            state = state[letter]
            if state is None:
                return None
        return state["term"]


class Lexicon:
    """Finds the terms of a text. A hit is (position, term, kind, quoted); the kind is ``word``, ``stem`` or ``misspelt``."""

    def __init__(self, terms: list[str]):
        self.words = {t for t in terms if not t.endswith("*")}
        self.stems = {t[:-1] for t in terms if t.endswith("*")}
        self.finder = MisspellingFinder([t for t in self.words if len(t) >= FUZZY_FROM])
        self.seen: dict[str, tuple[str, str, str] | None] = {}

    def _look_up(self, written: str) -> tuple[str, str, str] | None:
        for word in WORD.findall(written.lower()):
            if word in self.words:
                return word, word, "word"
            for n in STEM_LENGTHS:
                if word[:n] in self.stems:
                    return word, word[:n] + "*", "stem"
            term = self.finder.find(word) if FUZZY_FROM - 1 <= len(word) <= 40 else None
            if term:
                return word, term, "misspelt"
        return None

    def hits(self, text: str) -> list[tuple[int, str, str, str, bool]]:
        """(position, word, term, kind, quoted) of each hit, in order."""
        written, found, seen = text.split(), [], self.seen
        for k, w in enumerate(written):
            try:
                hit = seen[w]
            except KeyError:
                hit = self._look_up(w)
                if len(seen) >= REMEMBERED:
                    seen.clear()
                if len(w) <= 64:
                    seen[w] = hit
            if hit:
                found.append((k, *hit, self._quoted(written, k)))
        return found

    def _quoted(self, written: list[str], k: int) -> bool:
        if any(w.strip(".,:;!?").lower() in REPORTING for w in written[max(0, k - WINDOW) : k]):
            return True
        closes = lambda w: w.rstrip(".,:;!?")[-1:] in CLOSING and w.rstrip(".,:;!?") != ""
        # The nearest mark before the word must open a quotation, and the next one after it must close it.
        before = next((j for j in range(k, max(-1, k - WINDOW - 1), -1) if written[j][0] in OPENING or j < k and closes(written[j])), None)
        if before is None or before < k and closes(written[before]):
            return False
        after = next((w for j, w in enumerate(written[k : k + WINDOW + 1]) if closes(w) or j and w[0] in OPENING), None)
        return after is not None and closes(after)


class ToxicityModel:
    """Lexicon and hit weights; small enough to send to every task."""

    def __init__(self, terms: list[str], weights: dict[tuple, float], quoted: float):
        self.terms, self.weights, self.quoted = terms, weights, quoted
        self._lexicon: Lexicon | None = None

    def __getstate__(self):
        return {"terms": self.terms, "weights": self.weights, "quoted": self.quoted, "_lexicon": None}

    def score(self, text: str | None) -> float:
        self._lexicon = self._lexicon or Lexicon(self.terms)
        hits = [
            (at, self.weights.get((word, term), self.weights.get((kind, term), self.weights[kind])) * (self.quoted if quoted else 1.0))
            for at, word, term, kind, quoted in self._lexicon.hits(text or "")
        ]
        worst, first = 0.0, 0
        for last, (at, _) in enumerate(hits):
            while hits[first][0] < at - WINDOW:
                first += 1
            worst = max(worst, 1 - math.prod(1 - w for _, w in hits[first : last + 1]))
        return worst


def labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``text, toxic`` of at most ``LABELLED_ROWS`` labelled documents; equal texts count once, as toxic if any is."""
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS)
    texts = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    return texts.groupBy("text").agg(F.max("toxic").alias("toxic"))


def learn_terms(texts: DataFrame) -> list[str]:
    """Words and stems (written with ``*``) whose texts are toxic too often for chance."""
    rows, toxic = texts.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < rows:
        return sorted(KNOWN_TERMS)
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(?U)\w+"), F.lit(0)))
    stems = [F.transform(F.filter("words", lambda w, n=n: F.length(w) > n), lambda w, n=n: F.concat(F.substring(w, 1, n), F.lit("*"))) for n in STEM_LENGTHS]
    terms = texts.select("toxic", words.alias("words")).select("toxic", F.explode(F.array_distinct(F.concat("words", *stems))).alias("term"))
    share = toxic / rows
    counted = terms.groupBy("term").agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).where("t >= 3 and t >= 0.8 * n and length(term) <= 40")
    precision = F.col("t") / F.col("n")
    evidence = F.col("t") * F.log(precision / share) + F.when(F.col("t") < F.col("n"), (F.col("n") - F.col("t")) * F.log((1 - precision) / (1 - share))).otherwise(0)
    best = counted.withColumn("evidence", evidence).where(F.col("evidence") >= math.log(rows) + 5).orderBy(F.desc("evidence"), "term").limit(LEXICON_SIZE).collect()
    stems_found = {r.term[:-1] for r in best if r.term.endswith("*")}
    covered = lambda term: any(term[:n] in stems_found for n in STEM_LENGTHS if n < len(term.rstrip("*")))
    return sorted({r.term for r in best if not covered(r.term)} | set(KNOWN_TERMS))


def learn_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn lexicon and weights from labelled documents; with no usable labels the known insults remain."""
    texts = labelled_texts(documents, labels).checkpoint()
    terms = learn_terms(texts)

    def hits(batches):
        lexicon = Lexicon(terms)
        for batch in batches:
            rows = []
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                rows += {(word, term, kind, quoted, toxic) for _, word, term, kind, quoted in lexicon.hits(text)}
            yield pd.DataFrame(rows, columns=["word", "term", "kind", "quoted", "toxic"])

    seen = texts.mapInPandas(hits, "word string, term string, kind string, quoted boolean, toxic int")
    toxic, every, by_quote = Counter(), Counter(), defaultdict(lambda: [0, 0])
    for r in seen.groupBy("word", "term", "kind", "quoted").agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).collect():
        for key in ((r.word, r.term), (r.kind, r.term), r.kind):
            toxic[key] += r.t
            every[key] += r.n
        by_quote[r.quoted][0] += r.t
        by_quote[r.quoted][1] += r.n
    smoothed = lambda key, prior: (toxic[key] + 2 * prior) / (every[key] + 2)
    weights: dict = {kind: smoothed(kind, prior) for kind, prior in (("word", 0.9), ("stem", 0.8), ("misspelt", 0.2))}
    kinds = set(weights)
    weights |= {("misspelt", term): MISSPELT_INSULT for term in KNOWN_TERMS}
    weights |= {key: smoothed(key, weights.get(key, weights[key[0]])) for key in every if isinstance(key, tuple) and key[0] in kinds}
    for word, term in (k for k in every if isinstance(k, tuple) and k[0] not in kinds):
        kind = "word" if word == term else "stem" if term.endswith("*") else "misspelt"
        weights[word, term] = smoothed((word, term), weights[kind, term])
    (t1, n1), (t0, n0) = by_quote[True], by_quote[False]
    usual = (t0 + 1) / (n0 + 1)
    return ToxicityModel(terms, weights, min(1.0, (t1 / usual + 10 * QUOTED) / (n1 + 10)))


def with_toxicity(documents: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """Add a score from 0 to 1 for every whole text; null and empty texts score 0, equal texts the same."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array((shared.value.score(text.as_py()) for text in texts), pa.float64())

    return documents.withColumn(column, F.arrow_udf(score, "double")("text"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model that never saw the labels of the held-out fifth, which shows how good it is."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = learn_model(documents, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    scored = with_toxicity(documents, model, "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
