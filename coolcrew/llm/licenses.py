"""Licence notices in whole texts, by a positional index of rare words.

Each licence has templates: short notices with phrases that must stand in a match.  A template's
rarest words (of highest inverse document frequency over all templates) are its anchors.  An anchor in
a text proposes where the template would begin; each further template word that stands at its relative
position supports the proposal.  A proposal becomes a match if enough words support it and a mandatory
phrase stands within its reach, outside the sentences in which one licence mentions another.  Plain phrases of some licences are templates as well, with one anchor: all their words have to
stand in place, and every place is reported.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coolcrew.llm import tokens

# Phrase and label; a phrase's words stand consecutively.
PHRASES = (
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
)

# Label, notice and mandatory phrases, of which one has to stand in a match.
TEMPLATES = (
    ("mit", "released under the mit license", ("mit license",)),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files", ("permission is hereby granted free of charge",)),
    ("apache-2", "licensed under the apache license version 2 0", ("apache license version 2",)),
    ("gpl-3", "this work is licensed under the gnu general public license version 3", ("gnu general public license version 3",)),
    ("gpl-2", "this work is licensed under the gnu general public license version 2", ("gnu general public license version 2",)),
    *((f"gpl-{v}", f"under the terms of the gnu general public license as published by the free software foundation either version {v} of the license",
       (f"gnu general public license as published by the free software foundation either version {v}",
        f"gnu general public license as published by the free software foundation version {v}")) for v in (2, 3)),
    *((f"gpl-{v}", f"under the terms of the gnu general public license version {v} as published by the free software foundation",
       (f"under the terms of the gnu general public license version {v}",)) for v in (2, 3)),
    ("gpl-3", "gnu general public license version 3 29 june 2007", ("gnu general public license version 3 29 june 2007",)),
    ("gpl-2", "gnu general public license version 2 june 1991", ("gnu general public license version 2 june 1991",)),
    ("lgpl", "licensed under the gnu lesser general public license", ("gnu lesser general public license",)),
    ("lgpl", "under the terms of the gnu library general public license as published by the free software foundation",
     ("gnu library general public license as published by the free software foundation",)),
    ("lgpl", "gnu library general public license version 2 june 1991", ("gnu library general public license version 2 june 1991",)),
    ("agpl-3", "licensed under the gnu affero general public license version 3", ("gnu affero general public license",)),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     ("redistribution and use in source and binary forms",)),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
    ("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    ("cc-by-nc", "creative commons attribution noncommercial 4 0 international", ("attribution noncommercial",)),
    ("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
    ("cc-by-sa", "creative commons attribution sharealike 4 0 international", ("attribution sharealike",)),
    ("cc0", "to the extent possible under law the author has waived all copyright cc0 1 0 universal", ("cc0 1 0",)),
    ("cc0", "cc0 1 0 universal", ("cc0 1 0 universal",)),
    ("cc0", "has waived all copyright and related or neighboring rights to", ("waived all copyright and related or neighboring rights",)),
)
# Sentences in which the text of one licence names another one.
MENTIONS = (
    "use with the gnu affero general public license",
    "licensed under version 3 of the gnu affero general public license into a single combined work",
    "the special requirements of the gnu affero general public license section 13",
    "use the gnu lesser general public license instead of this license",
    "software is covered by the gnu lesser general public license instead",
    "secondary license means either the gnu general public license version 2 0 the gnu lesser general public license version 2 1 "
    "the gnu affero general public license version 3 0",
)
ANCHORS = 3
SUPPORT = 0.6  # share of a template's words that stand in place


def _hash(words: list[str]) -> list[int]:
    column = pa.array([" ".join(words)])
    return [h for _, data, bounds in tokens.text_slices(column) for h in tokens.find_words(data, bounds, tokens.ALNUM).hashes().tolist()]


def build_index(templates: tuple = TEMPLATES) -> tuple[list[tuple], dict[int, list[tuple[int, int]]]]:
    """Templates as (label, word hashes, mandatory phrases), and postings (template, position) of anchors.

    With each mandatory phrase stand the sentences that only mention it.  Plain phrases come last and have none.
    """
    def required(phrase: str) -> tuple[list[int], list[list[int]]]:
        return _hash(phrase.split()), [_hash(m.split()) for m in MENTIONS if f" {phrase} " in f" {m} "]

    hashed = [(label, _hash(notice.split()), [required(p) for p in phrases]) for label, notice, phrases in templates]
    seen = Counter(h for _, words, _ in hashed for h in set(words))
    postings: dict[int, list[tuple[int, int]]] = {}
    hashed += [(label, _hash(phrase.split()), []) for phrase, label in PHRASES]
    for k, (_, words, required_phrases) in enumerate(hashed):
        rare = sorted(set(words), key=lambda h: (seen[h], words.index(h)))[: ANCHORS if required_phrases else 1]
        for at, h in enumerate(words):
            if h in rare:
                postings.setdefault(h, []).append((k, at))
    return [(label, np.array(words, np.uint64), phrases) for label, words, phrases in hashed], postings


def find_phrase(hashes: np.ndarray, phrase: list[int], low: int = 0, high: int | None = None) -> np.ndarray:
    """First words of all places between ``low`` and ``high`` where the phrase's words stand consecutively."""
    part = hashes[low:high]
    n = len(part) - len(phrase) + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    at = np.flatnonzero(part[:n] == np.uint64(phrase[0]))
    for k, h in enumerate(phrase[1:], 1):
        at = at[part[at + k] == np.uint64(h)]
    return at + low


def _stands(hashes: np.ndarray, phrase: list[int], mentions: list[list[int]], low: int, high: int) -> bool:
    """Whether the phrase stands between ``low`` and ``high`` at a place that no mention covers."""
    ends = [int(at) + len(phrase) for at in find_phrase(hashes, phrase, low, high)]
    return any(not any(len(find_phrase(hashes, m, max(end - len(m), 0), end - len(phrase) + len(m))) for m in mentions) for end in ends)


def match_templates(hashes: np.ndarray, anchors: np.ndarray, index: tuple) -> Iterator[tuple[str, float, int | None]]:
    """Label, share of supporting words and, for a plain phrase, first word of every match in one text.

    ``anchors`` are word numbers.
    """
    templates, postings = index
    begins = {(k, int(i) - at) for i in anchors for k, at in postings[int(hashes[i])]}
    for k, begin in begins:
        label, words, phrases = templates[k]
        low, high = max(begin, 0), min(begin + len(words), len(hashes))
        in_place = np.count_nonzero(hashes[low:high] == words[low - begin : high - begin])
        if not phrases:
            if in_place == len(words):
                yield label, 1.0, begin
        elif in_place >= SUPPORT * len(words) and any(_stands(hashes, *p, low, high) for p in phrases):
            yield label, in_place / len(words), None


FOUND = [T.StructField("n_words", T.LongType()), T.StructField("n_base", T.LongType()), T.StructField("first_word", T.LongType()),
         T.StructField("last_word", T.LongType()), T.StructField("base_labels", T.StringType()),
         T.StructField("labels", T.StringType()), T.StructField("score", T.DoubleType())]


def license_report(docs: DataFrame) -> DataFrame:
    """Licences of every document, from its whole text; null text is empty.

    Returns doc_id, n_words, n_base (places where a plain phrase stands), first_word and last_word (the
    smallest and largest of them, from 0; else null), base_labels, labels (also those of templates; both
    sorted and joined by commas) and score (the best template's share of words in place; 1 for a phrase).
    """
    index = build_index()

    def scan(batch: pa.RecordBatch) -> list[pa.Array]:
        out: list[tuple] = []
        known = np.array(sorted(index[1]), np.uint64)
        for _, data, bounds in tokens.text_slices(batch.column("text")):
            words = tokens.find_words(data, bounds, tokens.ALNUM)
            hashes = words.hashes()
            anchors = np.flatnonzero(np.isin(hashes, known))
            cuts = np.searchsorted(anchors, words.first)
            for doc in range(len(bounds) - 1):
                first, end = words.first[doc], words.first[doc + 1]
                mine = anchors[cuts[doc] : cuts[doc + 1]]
                matches = sorted(match_templates(hashes[first:end], mine - first, index), key=lambda m: m[1]) if len(mine) else []
                found = {label: share for label, share, at in matches if at is None}
                base = [(at, label) for label, _, at in matches if at is not None]
                labels = {label for _, label in base}
                at = [k for k, _ in base]
                out.append((int(end - first), len(base), min(at, default=None), max(at, default=None), ",".join(sorted(labels)),
                            ",".join(sorted(labels | set(found))), 1.0 if base else max(found.values(), default=0.0)))
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        return [pa.array([r[k] for r in out], kind) for k, kind in enumerate(kinds)]

    return tokens.mapped(docs, ["doc_id"], FOUND, ["text"], scan).select("doc_id", *[F.col(f.name) for f in FOUND])
