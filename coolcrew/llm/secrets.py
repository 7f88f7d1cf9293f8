r"""Secrets in whole texts, by plain rules and by learned token formats.

Three rules name places that are secrets whatever they look like: long values assigned to names like
``password``, access key ids, and long runs of hexadecimal digits.  Many leaked tokens stand alone, though,
so the formats of credentials are learned as probabilistic automata: from tokens in the published formats of
well-known services, and from the values that the rules find in the documents themselves.  Another
automaton learns ordinary long words of the same documents.  Every candidate, a long run of letters,
digits and ``_.-``, is scored by all of them, and is a secret if a format explains it far better.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from coolcrew.llm import tokens
from coolcrew.llm.formats import infer_automaton, log_likelihood
from coolcrew.session import checkpointed

TOKEN = "token"
KINDS = ("assign", "access", "hex", TOKEN)
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGNED = 12  # characters of an assigned value
ACCESS = re.compile("AKIA[A-Z0-9]{14,}")
HEX = re.compile("[0-9a-f]{16,}")
CANDIDATE = re.compile("[A-Za-z0-9_.-]{16,}")

ALNUM, WORD = string.ascii_letters + string.digits, string.ascii_letters + string.digits + "_-"
# Published token formats: fixed text, or an alphabet and a number of characters of it.
TOKEN_FORMATS = {
    "github": ["ghp_", (ALNUM, 36)],
    "gitlab": ["glpat-", (WORD, 20)],
    "google": ["AIza", (WORD, 35)],
    "npm": ["npm_", (ALNUM, 36)],
    "sendgrid": ["SG.", (WORD, 22), ".", (WORD, 43)],
    "slack": ["xoxb-", (string.digits, 12), "-", (string.digits, 12), "-", (ALNUM, 24)],
    "stripe": ["sk_live_", (ALNUM, 24)],
}
ORDINARY = "ordinary"
EXAMPLES = 300  # of each format
MARGIN = 20.0  # a secret is e^20 times as likely in its format as among ordinary words


def rule_spans(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, start of the secret value) of all that the rules find, in order; kinds as in ``KINDS``."""
    found = [(m.start(), 0, m.end(), m.start(1)) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= ASSIGNED]
    found += [(m.start(), kind, m.end(), m.start()) for kind, rule in ((1, ACCESS), (2, HEX)) for m in rule.finditer(text)]
    return sorted(found)


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every run that could be a token; dots around it belong to the sentence."""
    for m in CANDIDATE.finditer(text):
        run = m[0]
        start, end = m.start() + len(run) - len(run.lstrip(".")), m.end() - len(run) + len(run.rstrip("."))
        if end - start >= 16:
            yield start, end


def _outside(spans: list[tuple[int, int, int, int]], places: Iterator[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """``places`` that no span touches; both in order."""
    at, reach = 0, 0
    for start, end in places:
        while at < len(spans) and spans[at][0] < end:
            reach = max(reach, spans[at][2])
            at += 1
        if reach <= start:
            yield start, end


def credential_examples(docs: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """format and value of up to ``examples`` different labelled strings of each format.

    Values found by a rule carry its name, and candidates outside of all rules are ordinary.  Values of
    one format fall into ``examples`` slots by their hash, and each slot keeps the value of least hash.
    """
    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column("text"):
                text = text.as_py() or ""
                spans = rule_spans(text)
                rows = {(KINDS[kind], text[value:end]) for _, kind, end, value in spans}
                rows |= {(ORDINARY, text[start:end]) for start, end in _outside(spans, candidates(text))}
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows, strict=True)], names=["format", "value"])

    mark = F.xxhash64("value")
    found = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(labelled, "format string, value string")
    return found.groupBy("format", F.pmod(mark, F.lit(examples)).alias("slot")).agg(F.min_by("value", mark).alias("value")).drop("slot")


def published_examples(spark: SparkSession, examples: int = EXAMPLES, seed: int = 17) -> DataFrame:
    """format and value of random tokens in the formats of ``TOKEN_FORMATS``."""
    def token(parts: list, draw: random.Random) -> str:
        return "".join(p if isinstance(p, str) else "".join(draw.choices(p[0], k=p[1])) for p in parts)

    draw = random.Random(seed)
    rows = [(name, token(parts, draw)) for name, parts in TOKEN_FORMATS.items() for _ in range(examples)]
    return spark.createDataFrame(rows, "format string, value string")


def learn_formats(examples: DataFrame) -> dict[str, list]:
    """An automaton for each format of ``examples`` (format, value), each learned in a task of its own."""
    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        states = infer_automaton(sorted(rows.value))
        return pd.DataFrame([(rows.format.iloc[0], k, end, list(steps), [p for p, _ in steps.values()], [s for _, s in steps.values()])
                             for k, (end, steps) in enumerate(states)], columns=["format", "state", "ends", "steps", "chances", "states"])

    schema = "format string, state int, ends double, steps array<string>, chances array<double>, states array<int>"
    out: dict[str, list] = {}
    for r in examples.groupBy("format").applyInPandas(learn, schema).orderBy("format", "state").collect():
        steps = zip(r.steps, zip(r.chances, r.states, strict=True), strict=True)
        out.setdefault(r.format, []).append((r.ends, dict(steps)))
    return out


def best_format(formats: dict[str, list], text: str) -> tuple[str | None, float]:
    """The format that explains ``text`` best, and the log of how much better it does than ordinary words."""
    plain = log_likelihood(formats.get(ORDINARY, []), text)
    return max(((name, log_likelihood(states, text) - plain) for name, states in formats.items() if name != ORDINARY),
               key=lambda found: found[1], default=(None, 0.0))


def find_secrets(docs: DataFrame, formats: dict[str, list], keep: list[str], margin: float = MARGIN) -> DataFrame:
    """Columns ``keep`` and ``secrets``, an array of (kind, start, end, format, score) for every document.

    Places are code points of the whole text, the end exclusive.  ``kind`` is the rule that finds a span,
    or ``token`` if only its format gives it away; the rules' spans stay whatever their score.  ``format``
    and ``score`` are those of :func:`best_format` for the secret value.  Spans stand in order of start,
    then kind as in ``KINDS``.  A null or empty text has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(formats)
    field = T.StructType.fromDDL("secrets array<struct<kind:string,start:int,end:int,format:string,score:double>>")[0]
    kind = to_arrow_schema(T.StructType([field])).field(0).type

    def spans(text: str) -> list[tuple]:
        ruled = rule_spans(text)
        found = [(start, k, end, *best_format(shared.value, text[value:end])) for start, k, end, value in ruled]
        for start, end in _outside(ruled, candidates(text)):
            name, score = best_format(shared.value, text[start:end])
            if score >= margin:
                found.append((start, KINDS.index(TOKEN), end, name, score))
        return [(KINDS[k], start, end, name, score) for start, k, end, name, score in sorted(found)]

    def scan(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([spans(text.as_py() or "") for text in batch.column("_text")], kind)]

    return tokens.mapped(docs.select(*keep, F.col("text").cast("string").alias("_text")), keep, [field], ["_text"], scan)


def secret_report(docs: DataFrame) -> DataFrame:
    """What :func:`find_secrets` finds in ``docs`` (doc_id, text), one row per document.

    Returns doc_id, the number of spans of each rule, base_sha256 (of ``kind:start:end`` of the rules' spans,
    joined by commas) and spans (the same text for all spans).
    """
    examples = checkpointed(credential_examples(docs).union(published_examples(docs.sparkSession)))
    found = find_secrets(docs, learn_formats(examples), ["doc_id"])

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != TOKEN)
    counts = [count(kind) for kind in KINDS if kind != TOKEN]
    return found.select("doc_id", *counts, F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
