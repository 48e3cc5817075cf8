"""Toxic documents by a weighted grammar of clauses.

Words are read as a few kinds: insults, threats, targets, negations and words that report speech. Finite-state
transducers, composed into one, rewrite a clause's insults and threats by what stands around them: denied, reported
or aimed at someone. What is counted are these outcomes, not words; how much each outcome says is learned from labels.
Insults are learned too, as the beginnings of words that toxic documents have and others do not.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.llm.common import held_out
from reelcast.llm.logistic import fit_logistic, labelled_sample, logistic

#: Known words of each kind in English, German, French and Spanish.
WORDS = {
    "threat": "kill kills killed killing hurt hurts hurting beat beats beating beaten shoot shoots shooting stab stabs stabbed stabbing "
              "destroy destroys destroyed destroying töten töte tötet getötet umbringen umgebracht schlagen schlage schlägt geschlagen "
              "erschießen erschieße erschossen tuer tue tué frapper frappe frappé détruire détruis détruit "
              "matar mato matado golpear golpeo golpeado destruir destruyo destruido",
    "target": "you your he she they du dich euch ihr tu toi vous te tú usted ustedes",
    "negation": "not no never nobody isn't aren't don't nicht kein keine nie niemand pas jamais aucun personne nunca nadie sin",
    "report": "said says wrote called quoted sagte schrieb nannte zitierte dit écrit appelé cité dijo escribió llamó citó",
}
KIND = {word: kind for kind, words in WORDS.items() for word in words.split()}
#: Words a negation reaches, and words between a threat or insult and its target.
REACH = 3

#: What is counted in a text, with the weight each outcome has as long as labels say nothing else.
OUTCOMES = {"insult": 2.0, "aimed insult": 3.0, "denied insult": 0.5, "reported insult": 0.5, "threat": 0.0, "aimed threat": 2.0}

#: Labelled documents to learn from, and the most insults that are learned.
SAMPLE, MOST_INSULTS = 16_000, 2_000


class Transducer:
    """Reads symbols and writes one for each. Arcs map a state and a symbol to the next state and what is written.

    Without an arc the symbol is copied, and the state falls by one towards 0.
    """

    def __init__(self, arcs: dict[tuple[int, str], tuple[int, str]]):
        self.arcs = arcs

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        return self.arcs.get((state, symbol), (max(0, state - 1), symbol))


def compose(first, second):
    """The transducer that rewrites what ``first`` writes by ``second``. Steps are remembered as one table."""
    class Composed:
        table: dict = {}

        def step(self, state, symbol):
            if (state, symbol) not in self.table:
                one, two = state or (0, 0)
                one, middle = first.step(one, symbol)
                two, out = second.step(two, middle)
                self.table[state, symbol] = (one, two), out
            return self.table[state, symbol]

    return Composed()


def _grammar():
    near = range(1, REACH + 1)
    always = 1 << 30  # reported speech lasts to the end of its clause
    negation = Transducer({(s, "negation"): (REACH, "negation") for s in range(REACH + 1)}
                          | {(s, "insult"): (s - 1, "denied insult") for s in near} | {(s, "threat"): (s - 1, "word") for s in near})
    report = Transducer({(0, "report"): (always, "report")})
    report.step = lambda state, symbol: (always if state or symbol == "report" else 0,
                                         {"insult": "reported insult", "threat": "word"}.get(symbol, symbol) if state else symbol)
    aim = Transducer({(s, "target"): (REACH, "target") for s in range(REACH + 1)}
                     | {(s, kind): (s - 1, f"aimed {kind}") for s in near for kind in ("insult", "threat")})
    return compose(compose(negation, report), aim), aim


#: ``GRAMMAR`` reads a clause forwards and aims at targets named before; ``AIM`` then reads it backwards for those named after.
GRAMMAR, AIM = _grammar()
_CLAUSE_END = re.compile(r"[.!?;:\n]")
#: A comma ends a clause if another subject follows.
_NEXT_SUBJECT = re.compile(r",(?=\s+(?:i|you|he|she|it|we|they|ich|du|er|sie|wir|ihr|je|tu|il|elle|nous|vous|yo|tú|él|ella)\b)")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


def clause_outcomes(clause: str, insults: dict[str, float]) -> list[tuple[str, float]]:
    """Outcomes of one clause in lower case, each with the weight of its word. ``insults`` are beginnings of words."""
    state, read = 0, []
    for word in _WORD.findall(clause):
        weight = max((insults[word[:n]] for n in range(3, len(word) + 1) if word[:n] in insults), default=0.0)
        state, out = GRAMMAR.step(state, "insult" if weight else KIND.get(word, "word"))
        read.append((out, weight or 1.0))
    state, found = 0, []
    for out, weight in reversed(read):
        state, out = AIM.step(state, out)
        if out in OUTCOMES:
            found.append((out, weight))
    return found[::-1]


class Reader:
    """Counts outcomes in texts. Only clauses that hold the beginning of an insult or a threat are read word by word."""

    def __init__(self, insults: dict[str, float]):
        self.insults, self.finder = insults, None

    def __getstate__(self):
        return {"insults": self.insults, "finder": None}

    def features(self, text: str) -> list[float]:
        if self.finder is None:
            import ahocorasick
            self.finder = ahocorasick.Automaton()
            for word in [*self.insults, *WORDS["threat"].split()]:
                self.finder.add_word(word, len(word))
            self.finder.make_automaton()
        text, done, totals = text.lower().replace("’", "'"), 0, dict.fromkeys(OUTCOMES, 0.0)
        for end, size in self.finder.iter(text):
            start = end - size + 1
            if start < done or start and text[start - 1].isalpha():
                continue
            stop = _CLAUSE_END.search(text, end)
            stop = stop.start() if stop else len(text)
            begin = max(text.rfind(c, done, start) for c in ".!?;:\n") + 1 or done
            for comma in _NEXT_SUBJECT.finditer(text, begin, start):
                begin = comma.end()
            comma = _NEXT_SUBJECT.search(text, end, stop)
            stop = comma.start() if comma else stop
            for outcome, weight in clause_outcomes(text[begin:stop], self.insults):
                totals[outcome] += weight
            done = stop
        return [math.log1p(v) for v in totals.values()]


def learn_insults(sample: DataFrame, least: int = 8, strength: float = 3.0) -> dict[str, float]:
    """Beginnings of words that at least ``least`` toxic documents have, far more often than others.

    Gives the log of how many times as often, from ``strength`` on. Of beginnings of each other, the longest that still
    covers nine tenths of the toxic documents is taken.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}"), F.lit(0)))
    terms = sample.select("id", "label", F.explode(words).alias("word"))
    begin = F.explode(F.transform(F.sequence(F.lit(3), F.least(F.char_length("word"), F.lit(12))), lambda n: F.substring("word", F.lit(1), n)))
    toxic = (terms.where("label = 1").select("id", begin.alias("term")).distinct()
             .groupBy("term").agg(F.count("*").alias("toxic")).where(F.col("toxic") >= least))
    clean = terms.where("label = 0").select("id", begin.alias("term")).join(toxic, "term", "left_semi").distinct()
    clean = clean.groupBy("term").agg(F.count("*").alias("clean"))
    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    odds = F.log((F.col("toxic") + 0.5) / (sizes.get(1, 0) + 1)) - F.log((F.coalesce("clean", F.lit(0)) + 0.5) / (sizes.get(0, 0) + 1))
    found = (toxic.join(clean, "term", "left").withColumn("odds", odds).where(F.col("odds") >= strength)
             .orderBy(F.desc("toxic"), "term").limit(MOST_INSULTS * 10).collect())
    toxic = {r.term: r.toxic for r in found}
    odds = {r.term: r.odds for r in found}
    longer = {}
    for term in toxic:
        if term[:-1] in toxic and toxic[term] >= 0.9 * toxic[term[:-1]]:
            longer[term[:-1]] = term
    chosen = [t for t in toxic if t not in longer and not any(t[:n] in toxic and t[:n] not in longer for n in range(3, len(t)))]
    return {t: odds[t] for t in sorted(chosen, key=lambda t: -toxic[t])[:MOST_INSULTS]}


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> tuple[Reader, np.ndarray]:
    """Learn insults and the weights of outcomes from at most ``SAMPLE`` labelled documents, none of them held out.

    One half of them teaches the insults, the other half what to make of them.
    """
    sample = labelled_sample(docs, labels, "toxic", SAMPLE, id_column, text_column)
    half = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(2))
    reader = Reader(learn_insults(sample.where(half == 0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [reader.features(t.as_py() or "") for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column(1)], names=["x", "label"])

    rows = sample.where(half == 1).select("text", "label").mapInArrow(read, "x array<double>, label int").collect()
    prior = np.array([*OUTCOMES.values(), -3.0])
    if not rows:
        return reader, prior
    return reader, fit_logistic(np.array([r.x for r in rows]), np.array([r.label for r in rows]), prior)


def score_toxicity(docs: DataFrame, model: tuple[Reader, np.ndarray], threshold: float = 0.5, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Score whole texts: the id, ``held_out``, ``score`` (0 to 1, higher is more toxic) and ``predicted`` (1 from ``threshold`` on).

    A null text is empty, and an empty text scores like one without insults or threats.
    """
    reader, weights = model

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([reader.features(t.as_py() or "") for t in batch.column(1)]).reshape(-1, len(OUTCOMES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(logistic(x, weights))], names=[id_column, "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    scored = docs.select(id_column, text_column).mapInArrow(score, f"`{id_column}` {kind}, score double")
    return scored.select(id_column, held_out(id_column).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
