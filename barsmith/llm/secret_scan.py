"""Incrementally scan every version of every text for credentials.

Each text is a *blob*, content-addressed by its SHA-256. A ledger table records the findings for each blob
and rule version, so a run only scans new blobs with all rules and existing blobs with new or changed rules.
The ledger stores offsets, never the secrets themselves. Only built-in Spark functions are used.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    inline,
    length,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from barsmith.functions.scalar import null_to_false
from barsmith.llm.documents import (
    ROW,
    count_elements,
    text_or_empty,
    replace_byte_ranges,
)
from barsmith.operators.joins import join_lookup
from barsmith.storage.layouts import static_partition
from barsmith.storage.scratch import materialize
from barsmith.storage.tables import StoredTable

PLACEHOLDER = "<SECRET>"


@dataclass(frozen=True)
class Rule:
    """A secret detection rule. Matches are leftmost and non-overlapping; secrets under ``min_length`` are dropped."""

    kind: str
    pattern: str
    """A Java regular expression that never matches the empty string."""
    group: int = 0
    """The capture group holding the secret, the only part that is redacted. It must extend to the end of the match."""
    min_length: int = 1

    @property
    def version(self) -> str:
        """A digest that changes whenever the rule does."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,31}-----",
    ),
    Rule(
        "service_token",
        r"(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|sk_live_|AIza)[A-Za-z0-9_-]{20,}",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@<>]++)(?=@)", 1),
)
RULES = BASE_RULES + FORMAT_RULES


class SecretLedger:
    """A record of completed scans and their findings, stored in a table at ``path``.

    Methods accept any DataFrame with a ``text`` column; the other columns identify the text's version, such as
    a path and a commit. Null text is treated as empty, and duplicate rows each get a result.

    The table has one row per finding, plus a completion marker (null ``start``) for each scanned blob and rule
    version. A run appends its rows atomically, so a failed run marks nothing as scanned.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[Rule] = RULES
    ) -> None:
        self.table = StoredTable(spark, path)
        self.rules = tuple(dict.fromkeys(rules))
        self._versions = [rule.version for rule in self.rules]

    def scan(self, df: DataFrame) -> DataFrame:
        """Add ``blob_id`` and ``secrets`` to every row, replacing any existing columns with those names.

        ``secrets`` lists each finding's ``kind`` and the ``start`` and ``end`` of its full match in code
        points, sorted by start offset and then by rule order.
        """
        scanned_df = self._with_findings(df)
        secrets = transform(
            "secrets",
            lambda x: struct(*(x[f].alias(f) for f in ("kind", "start", "end"))),
        )
        row = col(ROW).withField("blob_id", lower(F.hex("blob_id")))
        return scanned_df.select(
            row.withField("secrets", coalesce(secrets, array())).alias(ROW)
        ).select(f"{ROW}.*")

    def redact(self, df: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
        """Replace each secret, or run of overlapping secrets, in ``text`` with ``placeholder``."""
        starts = col("secrets.secret_start_byte")
        ends = col("secrets.secret_end_byte")
        row = col(ROW).withField(
            "text", replace_byte_ranges(col(ROW)["text"], starts, ends, placeholder)
        )
        return self._with_findings(df).select(row.alias(ROW)).select(f"{ROW}.*")

    def update(self, df: DataFrame) -> None:
        """Scan the (blob, rule version) pairs missing from the ledger and append the results."""
        blobs = df.select(_blob_id(), text_or_empty().alias("text"))
        if self.table.exists():
            pending = materialize(self._unseen(blobs.select("blob_id").distinct()))
            if pending.isEmpty():
                return
            blobs = join_lookup(blobs, pending, ["blob_id"])
        else:
            blobs = blobs.withColumn("due", lit(self._versions))
        new_partition = StoredTable(
            self.table.spark, self.table.path, static_partition(uuid.uuid4().hex)
        )
        new_partition.publish(
            _scan_blobs(blobs.dropDuplicates(["blob_id"]), self.rules)
        )

    def _entries(self) -> DataFrame:
        return self.table.read().filter(col("rule_version").isin(self._versions))

    def _unseen(self, blob_ids: DataFrame) -> DataFrame:
        markers = self._entries().filter(col("start").isNull())
        scanned = markers.groupBy("blob_id").agg(
            collect_set("rule_version").alias("seen")
        )
        pending = array_except(lit(self._versions), coalesce("seen", array()))
        return (
            blob_ids.join(scanned, "blob_id", "left")
            .select("blob_id", pending.alias("due"))
            .filter(size("due") > 0)
        )

    def _with_findings(self, df: DataFrame) -> DataFrame:
        self.update(df)
        rule_position = array_position(lit(self._versions), col("rule_version")).cast(
            "int"
        )
        kind = element_at(lit([rule.kind for rule in self.rules]), rule_position)
        finding = struct(
            "start",
            rule_position,
            kind.alias("kind"),
            "end",
            "secret_start_byte",
            "secret_end_byte",
        )
        matches = self._entries().filter(col("start").isNotNull())
        findings = materialize(
            matches.groupBy("blob_id").agg(
                sort_array(collect_list(finding)).alias("secrets")
            )
        )
        keyed_df = df.select(_blob_id(), struct("*").alias(ROW))
        return join_lookup(
            keyed_df,
            findings,
            ["blob_id"],
            "left",
            size=count_elements(findings, "secrets"),
        )


def _blob_id() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("blob_id")


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan each blob with the rule versions in its ``due`` column and return the ledger rows.

    Spark does not report match offsets. A text alternates between gaps and matches, so offsets are computed
    as a running sum of their lengths. The final gap has no match and becomes the scan's completion marker.
    """
    scans = array_compact(
        array(
            *(when(array_contains("due", rule.version), _scan(rule)) for rule in rules)
        )
    )
    segments = blobs.select("blob_id", inline(scans)).select(
        "*", posexplode_outer("steps").alias("place", "step")
    )
    lengths = segments.select(
        "blob_id",
        "rule_version",
        "place",
        (length("step.secret") < col("min_length")).alias("is_too_short"),
        length("step.match").alias("match_chars"),
        octet_length("step.secret").alias("secret_bytes"),
        (length("step.gap") + length("step.match")).alias("chars"),
        (octet_length("step.gap") + octet_length("step.match")).alias("bytes"),
    )
    window = (
        Window.partitionBy("blob_id", "rule_version")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def running_sum(length_col: str) -> Column:
        return when(
            col(length_col).isNotNull(), F.sum(length_col).over(window).cast("int")
        )

    with_offsets = lengths.withColumns(
        {"end": running_sum("chars"), "secret_end_byte": running_sum("bytes")}
    )
    return with_offsets.filter(~null_to_false(col("is_too_short"))).select(
        "blob_id",
        "rule_version",
        (col("end") - col("match_chars")).alias("start"),
        "end",
        (col("secret_end_byte") - col("secret_bytes")).alias("secret_start_byte"),
        "secret_end_byte",
    )


def _scan(rule: Rule) -> Column:
    segments = arrays_zip(
        split("text", rule.pattern).alias("gap"),
        regexp_extract_all("text", lit(rule.pattern), 0).alias("match"),
        regexp_extract_all("text", lit(rule.pattern), rule.group).alias("secret"),
    )
    return struct(
        lit(rule.version).alias("rule_version"),
        lit(rule.min_length).alias("min_length"),
        when(col("text").rlike(rule.pattern), segments).alias("steps"),
    )
