"""Detect credentials in text and use ownership counts to distinguish copied examples from live secrets.

An example key copied from documentation appears under many owners, whereas a real credential appears under one,
however often that owner repeats it. Candidates are hashed in the task that finds them; raw values never leave it.
"""

import hashlib
import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count_distinct,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from cardsieve.llm.corpus import sanitized_text
from cardsieve.operators.joins import HotKeys
from cardsieve.sources.scratch import materialize


@dataclass(frozen=True)
class Detector:
    """A rule matching ``lead`` followed by a value of at least ``min_length`` characters starting with ``prefix``.

    Matches from ``certain`` detectors are always reported; others only if their ownership and value indicate a live
    credential. The patterns must be valid in both Python's ``re`` and RE2.
    """

    kind: str
    characters: str
    min_length: int
    lead: str = ""
    prefix: str = ""
    certain: bool = True


DEFAULT_DETECTORS = (
    Detector(
        "assign",
        "[A-Za-z0-9+/_.=-]",
        min_length=6,
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
    ),
    Detector("access", "[A-Z0-9]", min_length=20, prefix="AKIA"),
    Detector("hex", "[0-9a-f]", min_length=24),
    Detector(
        "bearer",
        "[A-Za-z0-9+/_.=~-]",
        min_length=16,
        lead=r"(?i:bearer)\x20+",
        certain=False,
    ),
    Detector("opaque", "[A-Za-z0-9+_-]", min_length=20, certain=False),
)

_PLACEHOLDER_PATTERN = re.compile(
    "example|sample|dummy|changeme|placeholder|your|redacted|password|xxxx|12345678",
    re.I,
)
_MIN_BITS_PER_CHARACTER = 2.5
_CANDIDATE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "detector": pa.int32(),
        "end": pa.int64(),
        "value_start": pa.int64(),
        "secret_hash": pa.string(),
        "looks_live": pa.bool_(),
    }
)


def scan_secrets(
    docs: DataFrame,
    owner: Column | str,
    repository: Column | str,
    example_owners: int = 3,
    example_repositories: int = 3,
    detectors: tuple[Detector, ...] = DEFAULT_DETECTORS,
) -> DataFrame:
    """Scan each row's full text and return its ``doc_id`` and ``findings``, sorted by position and then detector.

    Each finding has a ``kind``, the match's ``start`` and ``end`` (exclusive) code point offsets, the secret's offset
    as ``value_start``, its SHA-256 as ``secret_hash``, the ``n_owners`` and ``n_repositories`` that have the same
    secret anywhere in ``docs``, and a ``verdict``:

    * ``example``: has at least ``example_owners`` owners and ``example_repositories`` repositories;
    * ``placeholder``: is too predictable to be a generated secret, or contains a placeholder keyword;
    * ``live``: looks generated and has at most one owner;
    * ``shared``: looks generated and has multiple owners.

    Matches of one kind are leftmost and non-overlapping. Matches from detectors with ``certain=False`` never overlap
    those of an earlier detector. Null or empty text has no findings. Null owners and repositories are not counted.
    Repositories are scoped by owner, so the same name under two owners counts twice. Duplicate rows are preserved in
    the result but do not affect the counts. Null ids are passed through, other columns are ignored, and empty input
    returns an empty result.
    """
    scanned = materialize(
        docs.select("doc_id", owner, repository, _extract_candidates(detectors))
        .toDF("doc_id", "owner", "repository", "candidates")
        .withColumn("row", monotonically_increasing_id()),
        "secret-candidates",
    )
    candidates = scanned.select(
        "row", "doc_id", "owner", "repository", inline("candidates")
    )
    ownership = materialize(
        candidates.groupBy("secret_hash", "owner")
        .agg(
            count_distinct("repository").alias("n_repositories"),
            F.count("*").alias("n_found"),
        )
        .groupBy("secret_hash")
        .agg(
            F.count("owner").alias("n_owners"),
            F.sum("n_repositories").alias("n_repositories"),
            F.sum("n_found").alias("n_found"),
        ),
        "secret-ownership",
    )
    is_example = (col("n_owners") >= example_owners) & (
        col("n_repositories") >= example_repositories
    )
    verdict = (
        when(is_example, "example")
        .when(~col("looks_live"), "placeholder")
        .when(col("n_owners") <= 1, "live")
        .otherwise("shared")
    )
    kind = get(lit([detector.kind for detector in detectors]), "detector").alias("kind")
    is_certain = get(lit([detector.certain for detector in detectors]), "detector")
    span_cols = ["start", "detector", kind, "end", "value_start"]
    secret_cols = ["secret_hash", "n_owners", "n_repositories"]
    finding = when(
        is_certain | (verdict == "live"),
        struct(*span_cols, *secret_cols, verdict.alias("verdict")),
    )
    classified = (
        HotKeys.from_sizes(ownership, ["secret_hash"], "n_found")
        .join(candidates, ownership, spread_by="row")
        .groupBy("row", "doc_id")
        .agg(sort_array(collect_list(finding)).alias("findings"))
        .drop("row")
    )
    empty_findings = array().cast(classified.schema["findings"].dataType)
    return classified.union(
        scanned.where(size("candidates") == 0).select("doc_id", empty_findings)
    )


def _extract_candidates(detectors: tuple[Detector, ...]) -> Column:
    """Extract candidate secrets and their offsets, searching only texts that pass a combined regex prefilter."""
    prefilter_pattern = "|".join(
        f"{d.lead}{re.escape(d.prefix)}{d.characters}{{{d.min_length - len(d.prefix)}}}"
        for d in detectors
    )

    def compile_pattern(d: Detector) -> re.Pattern:
        # After a lead, the match consumes the value even if it is too short to report.
        min_chars = 1 if d.lead else d.min_length - len(d.prefix)
        return re.compile(
            f"{d.lead}(?P<value>{re.escape(d.prefix)}{d.characters}{{{min_chars},}})",
            re.ASCII,
        )

    patterns = [compile_pattern(d) for d in detectors]

    def scan_text(text: str) -> list[tuple]:
        candidates = []
        matched_mask = bytearray(len(text))
        for detector_index, detector in enumerate(detectors):
            for match in patterns[detector_index].finditer(text):
                (start, end), value = match.span(), match["value"]
                if len(value) < detector.min_length:
                    continue
                looks_live = _looks_generated(value)
                if detector.certain or (
                    looks_live and matched_mask.find(1, start, end) < 0
                ):
                    digest = hashlib.sha256(value.encode()).hexdigest()
                    candidates.append(
                        (
                            start,
                            detector_index,
                            end,
                            match.start("value"),
                            digest,
                            looks_live,
                        )
                    )
                    matched_mask[start:end] = b"\1" * (end - start)
        return candidates

    @arrow_udf(from_arrow_type(pa.list_(_CANDIDATE_TYPE)))
    def find_candidates(texts: pa.Array) -> pa.Array:
        candidates = [[]] * len(texts)
        for row in np.flatnonzero(pc.match_substring_regex(texts, prefilter_pattern)):
            candidates[row] = scan_text(texts[row].as_py())
        return pa.array(candidates, pa.list_(_CANDIDATE_TYPE))

    return find_candidates(sanitized_text())


def _looks_generated(value: str) -> bool:
    """Check that ``value`` has a digit followed by a letter, no placeholder keyword and enough Shannon entropy."""
    if not re.search("[0-9][A-Za-z]", value) or _PLACEHOLDER_PATTERN.search(value):
        return False
    probabilities = [count / len(value) for count in Counter(value).values()]
    return -sum(p * math.log2(p) for p in probabilities) >= _MIN_BITS_PER_CHARACTER
