"""Secret scanning based on ownership frequency, implemented with built-in DataFrame functions only.

Regex rules find candidate secrets, then the distinct repositories and owners of each candidate's hash are counted
across the corpus. A value shared by many unrelated owners was copied from documentation. A random-looking value with
a single owner is probably a live credential. Values are hashed on extraction and never stored in plain text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.joins import salted_join
from tillworks.scratch import checkpointed


@dataclass(frozen=True)
class SecretRule:
    """A regex rule for detecting one kind of secret.

    Capture group ``group`` of ``pattern`` holds the secret value and must end where the full match ends. Texts that
    do not contain the ``anchor`` substring are skipped.
    """

    name: str
    pattern: str
    group: int = 0
    min_length: int = 1
    anchor: str = ""


# Matches of these rules are reported regardless of their verdict.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", min_length=16, anchor="AKIA"),
    SecretRule("hex", "[0-9a-f]{32,}"),
)
# Broader patterns, whose matches are reported only if classified as live.
EXTENDED_RULES = (
    SecretRule(
        "url_password",
        r"://[^\s/:@]++:([^\s/@]++)(?=@)",
        group=1,
        min_length=6,
        anchor="://",
    ),
    SecretRule(
        "bearer",
        r"Bearer\x20++([\w.~+/-]++=*+)",
        group=1,
        min_length=16,
        anchor="Bearer ",
    ),
    SecretRule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+", anchor="eyJ"
    ),
    SecretRule(
        "private_key",
        r"PRIVATE KEY-----\s++([A-Za-z0-9+/=\s]++)(?=-----END)",
        1,
        32,
        anchor="PRIVATE KEY-----",
    ),
    SecretRule(
        "opaque",
        r"(?<![\w-])(?=[\w-]{24})(?=[\w-]*?[a-z][A-Z])(?=[\w-]*?[0-9][A-Za-z])[\w-]++",
    ),
)
ALL_RULES = (*BASE_RULES, *EXTENDED_RULES)
# Common placeholders used instead of a real secret.
PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|redacted|change_?me|your[_-]|password|x{6}|0{8}|12345678"
MIN_DISTINCT_CHARACTERS = 6


@dataclass(frozen=True)
class OwnershipThresholds:
    """Thresholds for classifying a value as a copied example.

    A value is an example if it has at least ``example_owners`` owners, or if it has more than one owner and appears
    in at least ``example_repositories`` repositories.
    """

    example_owners: int = 3
    example_repositories: int = 20

    def verdict(self) -> Column:
        owners = F.col("owners")
        repositories = F.col("repositories")
        is_example = (owners >= self.example_owners) | (
            (owners > 1) & (repositories >= self.example_repositories)
        )
        return (
            F.when(is_example, "example")
            .when(F.col("looks_live"), "live")
            .otherwise("placeholder")
        )


class SecretScan:
    """Scan ``docs_df`` for secrets. ``repository`` and ``owner`` name the columns that identify each text's source.

    Texts are scanned in full regardless of length, and null text is treated as empty. A null owner or repository
    counts as one distinct value. Rows are scanned independently, so null ids and duplicate rows are preserved, though
    duplicates do not increase the owner or repository counts. Other columns are ignored, and empty input produces
    empty output.
    """

    def __init__(
        self,
        docs_df: DataFrame,
        repository: str,
        owner: str,
        id_col: str = "doc_id",
        text_col: str = "text",
        ownership: OwnershipThresholds = OwnershipThresholds(),
    ):
        self._id = F.col("id").alias(id_col)
        self._ownership = ownership
        self._scanned = checkpointed(
            docs_df.select(
                F.monotonically_increasing_id().alias("row"),
                docs_df[id_col].alias("id"),
                docs_df[repository].alias("repository"),
                docs_df[owner].alias("owner"),
                F.concat(
                    *(_matches(docs_df[text_col], rule) for rule in ALL_RULES)
                ).alias("matches"),
            )
        )

    def findings(self) -> DataFrame:
        """Return one row per candidate: id, ``kind``, span, hash, repository and owner counts, and ``verdict``.

        ``start`` and ``end`` are code point offsets, with ``end`` exclusive. The verdict is ``example``,
        ``placeholder`` or ``live``.
        """
        columns = (
            "kind",
            "start",
            "end",
            "secret_sha256",
            "repositories",
            "owners",
            "verdict",
        )
        return self._judged().select(self._id, *columns)

    def per_document(self) -> DataFrame:
        """Return each input row's id and the ``secrets`` to redact, sorted by start and then by `ALL_RULES` order.

        ``start`` is the offset of the secret value. ``match_start`` is the offset of the full match, which may
        include a prefix such as ``token=``.
        """
        reported_df = self._judged().filter(
            (F.col("precedence") < len(BASE_RULES)) | (F.col("verdict") == "live")
        )
        secret = F.struct(
            "start", "precedence", "kind", "end", "verdict", "match_start"
        )
        secrets_df = reported_df.groupBy("row").agg(
            F.sort_array(F.collect_list(secret)).alias("secrets")
        )
        return self._scanned.join(secrets_df, "row", "left").select(
            self._id, F.coalesce("secrets", F.array()).alias("secrets")
        )

    def _judged(self) -> DataFrame:
        end_offset = F.sum("advance").over(
            Window.partitionBy("row", "kind").orderBy("ordinal")
        )
        candidates_df = (
            self._scanned.select(
                "row", "id", "repository", "owner", F.inline("matches")
            )
            .withColumn("end", end_offset)
            .withColumn("start", F.col("end") - F.col("length"))
            .withColumn("match_start", F.col("end") - F.col("match_length"))
            .filter("long_enough")
        )
        ownership_counts_df = (
            self._scanned.select("repository", "owner", F.inline("matches"))
            .filter("long_enough")
            .select("secret_sha256", "owner", "repository")
            .distinct()
            .groupBy("secret_sha256", "owner")
            .count()
            .groupBy("secret_sha256")
            .agg(F.sum("count").alias("repositories"), F.count("*").alias("owners"))
        )
        joined_df = salted_join(
            candidates_df, ownership_counts_df, ["secret_sha256"], spread="row"
        )
        return joined_df.withColumn("verdict", self._ownership.verdict())


def _matches(text: Column, rule: SecretRule) -> Column:
    """Return an array of a rule's non-overlapping matches, from left to right.

    ``advance`` is the number of code points from the end of the previous match to the end of the current one.
    """
    pattern = F.lit(rule.pattern)
    raw_matches = F.arrays_zip(
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, rule.group).alias("value"),
        F.split(text, rule.pattern).alias("before"),
    )

    def build_match_struct(match: Column, ordinal: Column) -> Column:
        value = match["value"]
        has_enough_distinct_chars = (
            F.size(F.array_distinct(F.split(value, ""))) >= MIN_DISTINCT_CHARACTERS
        )
        return F.struct(
            F.lit(rule.name).alias("kind"),
            F.lit(ALL_RULES.index(rule)).alias("precedence"),
            ordinal.alias("ordinal"),
            (F.length(match["before"]) + F.length(match["whole"])).alias("advance"),
            F.length(value).alias("length"),
            F.length(match["whole"]).alias("match_length"),
            (F.length(value) >= rule.min_length).alias("long_enough"),
            F.sha2(value, 256).alias("secret_sha256"),
            (has_enough_distinct_chars & ~value.rlike(PLACEHOLDER_PATTERN)).alias(
                "looks_live"
            ),
        )

    matches = F.transform(
        F.filter(raw_matches, lambda match: match["whole"].isNotNull()),
        build_match_struct,
    )
    return F.when(
        text.contains(rule.anchor) & text.rlike(rule.pattern), matches
    ).otherwise(F.array())
