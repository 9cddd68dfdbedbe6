"""License notice detection using conditional compression.

A block of text that contains a template compresses far better with that template as the
dictionary. Blocks around cue words are compressed with every template, the templates are ranked by
compression saving, and the top candidates are diffed against the block word by word.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from reelrank.llm.batches import map_texts
from reelrank.llm.license_templates import (
    CUE_PATTERN,
    DECISIVE_WORDS,
    TEMPLATES,
    Template,
)
from reelrank.operators.arrays import to_numpy

# Characters of context included on each side of a cue.
CONTEXT_SIZE = 400

# Number of templates, ranked by compression saving, to diff against each block.
MAX_CANDIDATE_TEMPLATES = 8

# Minimum fraction of words that a notice must share with its template.
MIN_AGREEMENT = 0.75

WORD_PATTERN = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")

# Matches a negation shortly before a notice, in the same sentence.
NEGATION_PATTERN = re.compile(
    r"\b(not|never|no longer)(?: +\w+){0,3} *\Z", re.IGNORECASE
)

NOTICES_SCHEMA = """ARRAY<STRUCT<license: STRING, start: BIGINT, end: BIGINT, saving: DOUBLE,
    missing: ARRAY<STRING>, added: ARRAY<STRING>, confirmed: BOOLEAN>>"""


class Notice(NamedTuple):
    """A template match, with its span and word-level differences from the template."""

    license: str
    start: int
    end: int
    saving: float
    missing: list[str]
    added: list[str]
    confirmed: bool


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    cue_pattern: str = CUE_PATTERN,
) -> DataFrame:
    """Add ``notices`` (all matches) and ``licenses`` (the distinct confirmed licenses, sorted).

    Each notice has its template's ``license``, zero-based ``start`` and ``end`` character offsets,
    the compression ``saving`` relative to the template's saving on itself, and the ``missing`` and
    ``added`` words. A notice is not ``confirmed`` if those words change the meaning, such as a
    negation or a different version. Only text near a match of ``cue_pattern`` is searched.

    Null and empty texts have no notices. Rows are scanned independently, so ids may be null or
    duplicated, and no shuffle is needed.
    """
    result_type = to_arrow_type(DataType.fromDDL(NOTICES_SCHEMA))

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _LicenseScanner(templates, cue_pattern)
        for texts in batches:
            results = [[]] * len(texts)
            has_cue = pc.match_substring_regex(texts, cue_pattern, ignore_case=True)
            for row in np.flatnonzero(to_numpy(has_cue)):
                results[row] = list(scanner.scan(texts[row].as_py()))
            yield pa.array(results, result_type)

    notices = map_texts(F.make_valid_utf8("text"), scan_batches, NOTICES_SCHEMA)
    confirmed = F.filter("notices", lambda notice: notice["confirmed"])["license"]
    licenses = F.sort_array(F.array_distinct(confirmed))
    return docs.withColumn("notices", notices).withColumn("licenses", licenses)


class _CompiledTemplate:
    """A tokenized template with a compressor that uses it as the dictionary."""

    def __init__(self, template: Template):
        self.license = template.license
        self.words = WORD_PATTERN.findall(template.text.lower())
        encoded = _encode_words(self.words)
        dictionary = zstandard.ZstdCompressionDict(
            encoded, zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compress = _build_compressor(dictionary)
        self._full_saving = max(
            len(_build_compressor()(encoded)) - len(self._compress(encoded)), 1
        )

    def saving(self, block: bytes, baseline_size: int) -> float:
        """Return the bytes saved on ``block``, relative to those saved on the template itself."""
        return (baseline_size - len(self._compress(block))) / self._full_saving

    def compare(self, words: list[str], saving: float) -> Notice | None:
        """Return the best match in ``words`` with its diff, or None if below ``MIN_AGREEMENT``."""
        size = len(self.words)
        anchor = SequenceMatcher(
            None, self.words, words, autojunk=False
        ).find_longest_match()
        offset = max(anchor.b - anchor.a - size // 2, 0)
        window = words[offset : anchor.b - anchor.a + size + size // 2]
        opcodes = SequenceMatcher(
            None, self.words, window, autojunk=False
        ).get_opcodes()
        matches = [(j, j_end) for tag, _, _, j, j_end in opcodes if tag == "equal"]
        if not matches:
            return None
        start = matches[0][0]
        end = matches[-1][1]
        n_matched = sum(j_end - j for j, j_end in matches)
        if n_matched < MIN_AGREEMENT * max(size, (size + end - start) / 2):
            return None
        changes = [opcode[1:] for opcode in opcodes if opcode[0] != "equal"]
        missing = [word for i, i_end, _, _ in changes for word in self.words[i:i_end]]
        added = [
            word
            for *_, j, j_end in changes
            if start <= j < end
            for word in window[j:j_end]
        ]
        version_changed = any(word[0].isdigit() for word in missing)
        confirmed = DECISIVE_WORDS.isdisjoint(missing + added) and not version_changed
        return Notice(
            self.license,
            offset + start,
            offset + end,
            saving,
            missing,
            added,
            confirmed,
        )


class _LicenseScanner:
    def __init__(self, templates: Sequence[Template], cue_pattern: str):
        self._wordings = [_CompiledTemplate(template) for template in templates]
        self._reach = 2 * max(
            (len(template.words) for template in self._wordings), default=1
        )
        self._cues = re.compile(cue_pattern, re.IGNORECASE)
        self._compress = _build_compressor()

    def scan(self, text: str) -> Iterator[Notice]:
        """Yield all notices in order. Long blocks are scanned in overlapping windows."""
        for block in self._blocks(text):
            tokens = list(WORD_PATTERN.finditer(text, *block))
            words = [token[0].lower() for token in tokens]
            start = 0
            while start < len(words):
                next_start = start + self._reach
                for notice in self._notices(
                    words[start : start + 2 * self._reach], start
                ):
                    if notice.start < start + self._reach:
                        next_start = max(next_start, notice.end)
                        yield _locate_notice(notice, tokens, text)
                start = next_start

    def _blocks(self, text: str) -> list[list[int]]:
        blocks = []
        for cue in self._cues.finditer(text):
            if not blocks or cue.start() - CONTEXT_SIZE > blocks[-1][1]:
                blocks.append([max(cue.start() - CONTEXT_SIZE, 0), 0])
            blocks[-1][1] = cue.end() + CONTEXT_SIZE
        return blocks

    def _notices(self, words: list[str], offset: int) -> Iterator[Notice]:
        """Find the best match and recurse on both sides, yielding notices with word offsets."""
        if not self._cues.search(" ".join(words)):
            return
        block = _encode_words(words)
        baseline_size = len(self._compress(block))
        savings = [
            (template.saving(block, baseline_size), template)
            for template in self._wordings
        ]
        candidates = sorted(savings, key=lambda pair: -pair[0])[
            :MAX_CANDIDATE_TEMPLATES
        ]
        matches = (
            template.compare(words, saving)
            for saving, template in candidates
            if saving > 0
        )
        if best := max(filter(None, matches), key=_match_score, default=None):
            yield from self._notices(words[: best.start], offset)
            yield best._replace(start=offset + best.start, end=offset + best.end)
            yield from self._notices(words[best.end :], offset + best.end)


def _locate_notice(notice: Notice, tokens: list[re.Match], text: str) -> Notice:
    """Convert word offsets to character offsets, and mark the notice unconfirmed if negated."""
    start = tokens[notice.start].start()
    end = tokens[notice.end - 1].end()
    if negation := NEGATION_PATTERN.search(text, max(start - CONTEXT_SIZE, 0), start):
        notice = notice._replace(
            added=[negation[1].lower(), *notice.added], confirmed=False
        )
    return notice._replace(start=start, end=end)


def _match_score(notice: Notice) -> tuple[int, bool]:
    """Score by matched words minus differences, so a long license outranks one it contains."""
    n_matched = notice.end - notice.start - len(notice.added)
    return n_matched - len(notice.added) - len(notice.missing), notice.confirmed


def _encode_words(words: list[str]) -> bytes:
    """Encode each word as an incompressible hash, so that only shared words save bytes."""
    return b"".join(xxhash.xxh3_64_digest(word.encode()) for word in words)


def _build_compressor(
    dictionary: zstandard.ZstdCompressionDict | None = None,
) -> Callable:
    return zstandard.ZstdCompressor(
        level=6, dict_data=dictionary, write_dict_id=False
    ).compress
