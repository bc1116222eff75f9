"""Detect credentials in text and classify them as live or example values based on ownership.

Regex patterns find candidates. Each candidate value is hashed, and distinct repositories and owners are counted
per hash across the corpus. A value with many owners is assumed to be copied from documentation; one with only
one or two is likely live. Only built-in Spark functions are used, and candidate values are shuffled only as hashes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.llm.documents import KEY_COLUMNS, key_columns, join_results
from lapsewatch.operators.lineage import checkpointed
from lapsewatch.operators.lookups import SkewAwareLookup

REDACTED = "[secret]"


@dataclass(frozen=True)
class Detector:
    """A rule matching ``pattern`` (leftmost, non-overlapping). ``group`` captures the value and must end the match.

    A match is accepted if its value has at least ``min_length`` characters and matches the ``shape`` regex.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    shape: str = ""


# Findings from these detectors are always reported; ownership only determines the live/example label.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", r"[0-9a-f]{24,}"),
)
# Findings from these detectors are reported only if ownership classifies them as live.
OWNERSHIP_DETECTORS = (
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]*[A-Za-z0-9+/=])",
        1,
        40,
    ),
    Detector(
        "prefixed",
        r"\b(?:gh[opsur]_|xox[abprs]-|[sr]k[-_]|AIza|eyJ)[A-Za-z0-9_.-]{19,}\w",
        shape="[0-9]",
    ),
    Detector("url_password", r"://[^\s/:@]{1,128}+:([^\s/@]{6,256}+)(?=@)", 1),
    Detector(
        "opaque",
        r"[A-Za-z0-9+_]{24,}+={0,2}",
        shape=r"^(?=.*[a-z])(?=.*[A-Z])(?:\D*+\d++){3}",
    ),
)
DETECTORS = BASE_DETECTORS + OWNERSHIP_DETECTORS


def scan_secrets(
    documents: DataFrame, repository: Column, owner: Column, example_owners: int = 3
) -> DataFrame:
    """Return each input row as a ``document`` struct, along with the ``secrets`` detected in it.

    ``repository`` and ``owner`` identify a row's origin; null counts as one unknown value. A value is classified
    as an example if it has at least ``example_owners`` owners and as many repositories, and as ``live`` otherwise.

    ``secrets`` is sorted by start, then by detector. Each entry has the value's ``start`` and ``end`` (code
    points, end exclusive), ``match_start`` (start of the full match, including a prefix such as ``token=``),
    ``kind``, ``base`` (found by a base detector), ``live``, ``owners``, ``repositories`` and
    ``covered_to``, the maximum end of the preceding findings. A non-base finding is dropped if an earlier
    finding already covers it. Null text has no secrets. Duplicate rows are all returned but counted once,
    ids may be null or non-unique, and empty input returns no rows.
    """
    candidates = checkpointed(_candidates(documents, repository, owner))
    digest_origins = candidates.select("digest", "owner", "repository").distinct()
    repo_counts = digest_origins.groupBy("digest", "owner").count()
    ownership = repo_counts.groupBy("digest").agg(
        F.count("*").alias("owners"), F.sum("count").alias("repositories")
    )

    with_ownership = (
        SkewAwareLookup(ownership, "digest", store=checkpointed)
        .join(candidates.drop("owner", "repository"))
        .drop("digest")
    )
    label_columns = {
        "kind": F.lit([detector.kind for detector in DETECTORS])[F.col("detector")],
        "base": F.col("detector") < len(BASE_DETECTORS),
        "live": F.least("owners", "repositories") < example_owners,
    }
    findings = (
        with_ownership.withColumns(label_columns).filter("base OR live").distinct()
    )
    preceding_window = (
        Window.partitionBy(*KEY_COLUMNS)
        .orderBy("start", "detector")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    findings = findings.withColumn(
        "covered_to", F.coalesce(F.max("end").over(preceding_window), F.lit(0))
    )
    secret = F.struct(
        "start",
        "detector",
        "end",
        "kind",
        "base",
        "live",
        "owners",
        "repositories",
        "covered_to",
        "match_start",
    )
    by_document = findings.filter("base OR end > covered_to").groupBy(*KEY_COLUMNS)
    secrets_lookup = SkewAwareLookup(
        by_document.agg(F.sort_array(F.collect_list(secret)).alias("secrets")),
        *KEY_COLUMNS,
        store=checkpointed
    )
    return join_results(documents, secrets_lookup).select(
        "document", F.coalesce("secrets", F.array()).alias("secrets")
    )


def redacted(text: Column, secrets: Column, placeholder: str = REDACTED) -> Column:
    """Replace each span in ``secrets`` with a placeholder, merging overlapping spans. Null text stays null."""

    def redact_segment(secret: Column) -> Column:
        gap = F.substring(text, secret.covered_to + 1, secret.start - secret.covered_to)
        return F.when(
            secret.start >= secret.covered_to, F.concat(gap, F.lit(placeholder))
        )

    suffix = F.substr(text, F.array_max(secrets["end"]) + 1)
    return F.when(
        F.size(secrets) > 0,
        F.concat(F.array_join(F.transform(secrets, redact_segment), ""), suffix),
    ).otherwise(text)


def _candidates(documents: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """Return one row per accepted match in each distinct document, with its offsets and value digest."""
    origin_columns = [*KEY_COLUMNS, "repository", "owner"]
    texts = documents.select(
        *key_columns(), repository.alias("repository"), owner.alias("owner"), "text"
    )
    matches_by_detector = F.array(
        *(_find_matches(F.col("text"), detector) for detector in DETECTORS)
    )
    detector_results = texts.select(
        *origin_columns, F.posexplode(matches_by_detector).alias("detector", "matches")
    )
    matches = detector_results.select(
        *origin_columns, "detector", F.posexplode("matches").alias("number", "match")
    )
    matches = matches.select(
        *origin_columns, "detector", "number", "match.*"
    ).distinct()

    # A match's end offset is the running total of gap and match lengths.
    cumulative_window = (
        Window.partitionBy(*origin_columns, "detector")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    accepted_matches = matches.withColumn(
        "end", F.sum("advance").over(cumulative_window).cast("int")
    ).filter("accepted")
    start_columns = {
        "start": F.col("end") - F.col("length"),
        "match_start": F.col("end") - F.col("match_length"),
    }
    return accepted_matches.withColumns(start_columns).select(
        *origin_columns, "detector", *start_columns, "end", "digest"
    )


def _find_matches(text: Column, detector: Detector) -> Column:
    """Return each match's length and end relative to the previous one, plus its value's length, digest and validity."""

    def build_match_struct(part: Column) -> Column:
        value = part["value"]
        return F.struct(
            (F.length(part["gap"]) + F.length(part["whole"])).alias("advance"),
            F.length(part["whole"]).alias("match_length"),
            F.length(value).alias("length"),
            F.unhex(F.sha2(value, 256)).alias("digest"),
            (
                (F.length(value) >= detector.min_length) & value.rlike(detector.shape)
            ).alias("accepted"),
        )

    pattern = F.lit(detector.pattern)
    parts = F.arrays_zip(
        F.split(text, detector.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, detector.group).alias("value"),
    )
    matches = F.transform(
        F.filter(parts, lambda part: part["whole"].isNotNull()), build_match_struct
    )
    return F.when(text.rlike(detector.pattern), matches)
