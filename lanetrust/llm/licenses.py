"""License detection based on SPDX identifier tags and phrases from common license notices.

An Aho-Corasick automaton finds all matches in a single pass over a text's words, regardless of the
number of phrases. The matches are combined into one license expression and evaluated.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lanetrust.llm.frames import with_struct_fields
from lanetrust.llm.license_terms import (
    LicenseExpression,
    Terms,
    evaluate,
    extract_leading_expression,
)
from lanetrust.llm.tokens import ALPHANUMERIC_WORDS, map_text_chunks

SPDX_TAG = "spdx license identifier"
UNPARSABLE_TAG = "unreadable-tag"

# Normalized lowercase phrases mapped to license labels. Positions are reported for base phrases.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
EXTRA_PHRASES = {
    "all rights reserved": "all-rights-reserved",
    "alle rechte vorbehalten": "all-rights-reserved",
    "todos los derechos reservados": "all-rights-reserved",
    "tous droits réservés": "all-rights-reserved",
    "apache 2 0 license": "apache-2",
    "apache license 2 0": "apache-2",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "creative commons attribution 3 0": "cc-by",
    "creative commons attribution 4 0": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc0 1 0": "cc0-1",
    "eclipse public license": "epl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "isc license": "isc",
    "mit license": "mit",
    "permission is hereby granted free of charge to any person": "mit",
    "mozilla public license": "mpl",
    "released into the public domain": "public-domain",
}
TAG_SCORE = 1.0
NOTICE_SCORE = 0.8
UNREADABLE_SCORE = 0.4

ALL_RIGHTS_RESERVED = "all-rights-reserved"
# Opening phrases of license texts, and wording that links a copyright line to a license name.
GRANT_PHRASES = (
    "permission is hereby granted free of charge to any person",
    "redistribution and use in source and binary forms",
)
_GRANTED_UNDER = re.compile(
    rb"(this \w+ (code )?is )?(licen[cs]ed|released|distributed|available)"
    rb"( under( the terms of)?( the| a)?)?"
)
# Words allowed around the "or" between two license names, in addition to version numbers.
_CONNECTOR_WORDS = frozenset(
    b"a alternatively an at choice either else if licence license like of only option or prefer"
    b" terms the under v version you your".split()
)
_OR_LATER = re.compile(rb"\bor (at your option )?(any )?(later|newer|higher|above)\b")
_VERSION = re.compile(rb"v?\d+")
_SENTENCE_END = re.compile(rb"[.!?]\s+(?![\sa-z0-9])|\n\s*\n")
_WORD_NORMALIZATION_TABLE = bytes(
    byte if ALPHANUMERIC_WORDS[byte] else 32 for byte in range(256)
).lower()
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_base": pa.int64(),
        "first_word": pa.int64(),
        "last_word": pa.int64(),
        "base_labels": pa.string(),
        "labels": pa.string(),
        "score": pa.float64(),
        "expression": pa.string(),
        "terms": pa.string(),
    }
)

Span = tuple[int, int]


class PhraseMatch(NamedTuple):
    start: int
    end: int
    phrase: str


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_WORD_NORMALIZATION_TABLE).split()


def _is_license_choice(gap_text: bytes) -> bool:
    """Check whether "or" joins two license names in the same sentence, ignoring "or later"."""
    words = _OR_LATER.sub(b"", b" ".join(_tokenize(gap_text))).split()
    only_connectors = all(
        word in _CONNECTOR_WORDS or _VERSION.fullmatch(word) for word in words
    )
    return b"or" in words and only_connectors and not _SENTENCE_END.search(gap_text)


def _is_license_grant(gap_text: bytes, phrase: str) -> bool:
    """Check whether a license grant directly follows an "all rights reserved" notice.

    If so, the notice is only the license's copyright header.
    """
    normalized = b" ".join(_tokenize(gap_text))
    return (
        bool(_GRANTED_UNDER.fullmatch(normalized))
        if normalized
        else phrase in GRANT_PHRASES
    )


def _iter_spdx_lines(
    text: bytes, word_spans: list[Span], tags: list[PhraseMatch]
) -> Iterator[tuple[PhraseMatch, str]]:
    """Yield each SPDX tag followed by a colon, with its value up to the line end or next tag."""
    end_offsets = [*(word_spans[tag.start][0] for tag in tags[1:]), len(text)]
    for tag, end_offset in zip(tags, end_offsets, strict=True):
        remainder = text[word_spans[tag.end - 1][1] : end_offset]
        if match := re.match(rb"[ \t]*:([^\r\n]*)", remainder):
            yield tag, match[1].lower().decode(errors="replace")


@dataclass(frozen=True)
class _LicenseScanner:
    base_phrases: Mapping[str, str]
    phrases: Mapping[str, str]

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Automaton over space-delimited words that treats each UTF-8 byte as one character."""
        automaton = ahocorasick.Automaton()
        for phrase in (SPDX_TAG, *self.phrases):
            automaton.add_word(f" {phrase} ".encode().decode("latin-1"), phrase)
        automaton.make_automaton()
        return automaton

    def hits(self, words: list[bytes]) -> list[PhraseMatch]:
        padded_text = b" ".join([b"", *words, b""]).decode("latin-1")
        matches, offset, word_count = [], 0, 0
        for end_offset, phrase in self.automaton.iter(padded_text):
            word_count += padded_text.count(" ", offset, end_offset)
            offset = end_offset
            matches.append(
                PhraseMatch(word_count - phrase.count(" ") - 1, word_count, phrase)
            )
        return sorted(matches)

    def notices(
        self, text: bytes, word_spans: list[Span], matches: list[PhraseMatch]
    ) -> Iterator[LicenseExpression]:
        """Yield one expression per notice, combining consecutive alternative licenses with OR."""
        alternatives = set()
        for match, next_match in pairwise([*matches, None]):
            alternatives.add(label := self.phrases[match.phrase])
            if next_match:
                gap_text = text[
                    word_spans[match.end - 1][1] : word_spans[next_match.start][0]
                ]
                if label == ALL_RIGHTS_RESERVED and _is_license_grant(
                    gap_text, next_match.phrase
                ):
                    alternatives.remove(label)
                    continue
                has_rights_reserved = ALL_RIGHTS_RESERVED in (
                    label,
                    self.phrases[next_match.phrase],
                )
                if next_match.start < match.end or (
                    not has_rights_reserved and _is_license_choice(gap_text)
                ):
                    continue
            yield evaluate(" or ".join(sorted(alternatives)))
            alternatives = set()

    def licensings(
        self, text: bytes, matches: list[PhraseMatch]
    ) -> dict[LicenseExpression, float]:
        """Map tag and notice expressions to scores. Phrases inside tags do not count as notices."""
        tag_scores, tag_word_indices = {}, set()
        word_spans = [
            word.span()
            for word in re.finditer(
                rb"[^ ]+", text.translate(_WORD_NORMALIZATION_TABLE)
            )
        ]
        tags = [match for match in matches if match.phrase == SPDX_TAG]
        for tag, line in _iter_spdx_lines(text, word_spans, tags) if tags else ():
            expression = extract_leading_expression(line)
            try:
                tag_scores[evaluate(expression)] = TAG_SCORE
            except ValueError:
                tag_scores[evaluate(UNPARSABLE_TAG)] = UNREADABLE_SCORE
            else:
                tag_word_indices.update(
                    range(tag.end, tag.end + len(_tokenize(expression.encode())))
                )
        notice_matches = [
            match
            for match in matches
            if match.phrase != SPDX_TAG and match.start not in tag_word_indices
        ]
        return (
            dict.fromkeys(self.notices(text, word_spans, notice_matches), NOTICE_SCORE)
            | tag_scores
        )

    def scan(self, text: bytes) -> dict:
        words = _tokenize(text)
        matches = self.hits(words)
        detections = self.licensings(text, matches) if matches else {}
        base_matches = [match for match in matches if match.phrase in self.base_phrases]
        base_labels = {self.base_phrases[match.phrase] for match in base_matches}
        clauses = sorted(expr.expression for expr in detections)
        if len(clauses) > 1:
            clauses = [
                f"({clause})" if " OR " in clause else clause for clause in clauses
            ]
        return {
            "n_words": len(words),
            "n_base": len(base_matches),
            "first_word": base_matches[0].start if base_matches else None,
            "last_word": base_matches[-1].start if base_matches else None,
            "base_labels": ",".join(sorted(base_labels)),
            "labels": ",".join(
                sorted(base_labels.union(*(expr.labels for expr in detections)))
            ),
            "score": max(detections.values(), default=0.0),
            "expression": " AND ".join(clauses) or None,
            "terms": min(
                (expr.terms for expr in detections), default=Terms.UNKNOWN
            ).name.lower(),
        }

    def scan_all(self, texts: list[bytes]) -> pa.Array:
        return pa.array([self.scan(text) for text in texts], _SCAN_RESULT_TYPE)


def scan_licenses(
    docs: DataFrame,
    base_phrases: Mapping[str, str] = BASE_PHRASES,
    extra_phrases: Mapping[str, str] = EXTRA_PHRASES,
) -> DataFrame:
    """Scan each row's full ``text`` for licenses and add the results as columns, without a shuffle.

    Words are sequences of letters, digits and non-ASCII characters, with ASCII letters lowercased.

    - ``n_words``, ``n_base``: counts of words and of base phrase matches, including overlaps;
    - ``first_word``, ``last_word``: zero-based word index where the first and last base phrase
      matches start, or null if there are none;
    - ``base_labels``, ``labels``: sorted, comma-separated labels of base matches and of all
      detections;
    - ``score``: highest confidence: 1 for an SPDX tag, 0.8 for a notice, 0.4 for an unparsable tag,
      otherwise 0;
    - ``expression``: all detections joined by AND, or null;
    - ``terms``: the effective terms of that expression (see ``Terms``).

    Null or empty text gives zero words, empty labels and ``unknown`` terms. Rows are scanned
    independently, so duplicates get identical results and empty input gives empty output. Existing
    columns with the names above are replaced; all others are preserved, including nulls.
    """
    scanner = _LicenseScanner(dict(base_phrases), {**extra_phrases, **base_phrases})
    scan_result = map_text_chunks(
        scanner.scan_all, from_arrow_type(_SCAN_RESULT_TYPE), F.col("text")
    )
    return with_struct_fields(docs, scan_result)
