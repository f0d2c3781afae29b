"""Model inputs: category dictionaries, training samples, split and folds.

Target labels are automaton states, so a label holds a large share of all
samples.  Ranks within a label (for the exact stratified split and the
contiguous folds) therefore use the ordered scan, which spreads each label
over many tasks, instead of a window partitioned by label.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termflow.functions.checks import require_columns
from termflow.operators.cleaning import HISTORY_ORDER
from termflow.operators.ordered_scan import ScanSpec, ordered_scan
from termflow.session import bounded_broadcast, reliable_checkpoint

FEATURES = ("ppp", "ppa", "state_code", "program_code")
N_FEATURES = len(FEATURES)
TEST_SIZE = 0.2
SEED = 42
N_FOLDS = 5

# Samples are counted by so many leading bits of their hash to find where a label's train part ends.
SPLIT_BITS = 12

# Dictionaries larger than this are joined by shuffle instead of broadcast.
MAX_BROADCAST_LABELS = 1_000_000

SAMPLE_COLUMNS = ("file_id", "row_num", "id", "period", "ppp", "ppa", "state_code", "program_code", "next_state")


class NoSamplesError(ValueError):
    """No trajectory row has a successor."""


class SingletonClassError(ValueError):
    """A target label has a single sample, so it cannot be stratified."""


def category_codes(labelled: DataFrame) -> DataFrame:
    """State, programme and target dictionaries: label -> rank in code-point order."""
    kinds = labelled.select(
        F.explode(
            F.array(
                F.struct(F.lit("state").alias("kind"), F.col("state").alias("label")),
                F.struct(F.lit("program").alias("kind"), F.col("program").alias("label")),
                F.struct(F.lit("target").alias("kind"), F.col("next_state").alias("label")),
            )
        ).alias("e")
    ).select("e.kind", "e.label")
    distinct = kinds.filter(F.col("label").isNotNull()).distinct()
    w = Window.partitionBy("kind").orderBy("label")
    return distinct.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def _dictionary(codes: DataFrame, kind: str, label_col: str, code_col: str) -> DataFrame:
    d = codes.filter(F.col("kind") == kind).select(F.col("label").alias(label_col), F.col("code").alias(code_col))
    return bounded_broadcast(d, MAX_BROADCAST_LABELS)


def encode_features(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Add state_code and program_code (-1 for a null or unknown programme)."""
    out = rows.join(_dictionary(codes, "state", "state", "state_code"), "state", "left")
    out = out.join(_dictionary(codes, "program", "program", "program_code"), "program", "left")
    return out.withColumn("program_code", F.coalesce(F.col("program_code"), F.lit(-1)).cast("int"))


def samples(labelled: DataFrame, codes: DataFrame, check: bool = True) -> DataFrame:
    """Training samples with ``path`` and ``state`` kept for ordering and baselines."""
    require_columns(labelled, ("file_id", "row_num", "path", "id", "period", "program", "ppp", "ppa", "state",
                               "next_state"), "the training set")
    rows = labelled.filter(F.col("next_state").isNotNull()).select(
        "file_id", "row_num", "path", "id", "period", "program", "ppp", "ppa", "state", "next_state"
    )
    out = encode_features(rows, codes)
    if check and out.limit(1).count() == 0:
        raise NoSamplesError("no training sample: no trajectory row has a successor")
    return out


def training_set(labelled: DataFrame, codes: DataFrame) -> DataFrame:
    """One sample per trajectory row with a successor: features and target."""
    return samples(labelled, codes).select(*SAMPLE_COLUMNS)


def test_count(n: int, test_size: float = TEST_SIZE) -> int:
    """Smallest integer not below test_size * n."""
    return int(math.ceil(round(test_size * n, 9)))


def train_quotas(label_counts: dict[str, int], test_size: float = TEST_SIZE) -> dict[str, int]:
    """Train rows per label: floor shares, remainder to the largest fractions."""
    n = sum(label_counts.values())
    n_train = n - test_count(n, test_size)
    exact = {k: n_train * c / n for k, c in label_counts.items()}
    quota = {k: int(math.floor(v)) for k, v in exact.items()}
    short = n_train - sum(quota.values())
    by_frac = sorted(label_counts, key=lambda k: (-(exact[k] - quota[k]), k))
    for k in by_frac[:short]:
        quota[k] = quota[k] + 1
    return quota


def label_counts(df: DataFrame, label: str = "next_state") -> dict[str, int]:
    """Rows per label (one small row per target label reaches the driver)."""
    return {r[0]: int(r[1]) for r in df.groupBy(label).count().collect()}


def quota_edge(sizes: dict[int, int], quota: int) -> tuple[int, int]:
    """The slice of ranks in which a quota ends, and how many of its rows belong to the quota."""
    for s in sorted(sizes):
        if quota < sizes[s]:
            return s, quota
        quota -= sizes[s]
    return max(sizes) + 1, 0


def stratified_split(sample_df: DataFrame, test_size: float = TEST_SIZE, seed: int = SEED,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Exact stratified train/test split, repeatable for a seed.

    Within a label, rows are ranked by a seeded 64-bit hash of their key (a
    deterministic pseudo-random order); the first ``quota`` rows train.  Counting rows
    by the hash's leading bits shows where a quota ends, so only the rows there are sorted.
    ``keep`` names columns of the samples that the result carries too.
    """
    hashed = sample_df.withColumn("_h", F.xxhash64(F.lit(seed), "file_id", "row_num")).select(
        "next_state", "_h", "file_id", "row_num", F.shiftright("_h", 64 - SPLIT_BITS).cast("int").alias("_slice"), *keep
    )
    sizes: dict[str, dict[int, int]] = {}
    for label, part, n in hashed.groupBy("next_state", "_slice").count().collect():
        sizes.setdefault(label, {})[part] = n
    counts = {label: sum(of.values()) for label, of in sizes.items()}
    single = sorted(k for k, c in counts.items() if c < 2)
    if single:
        raise SingletonClassError(f"target labels with a single sample: {single}")
    quotas = train_quotas(counts, test_size)
    edges = {label: quota_edge(sizes[label], quota) for label, quota in sorted(quotas.items())}
    edge, rest = (
        F.element_at(F.create_map(*[x for k, v in edges.items() for x in (F.lit(k), F.lit(v[i]))]), F.col("next_state")) for i in (0, 1)
    )
    ranked = ordered_scan(
        hashed.filter(F.col("_slice") == edge), ScanSpec(key="next_state", order=("_h", "file_id", "row_num"), position=True)
    )

    def parted(rows: DataFrame, trains) -> DataFrame:
        return rows.select("file_id", "row_num", "next_state", F.when(trains, "train").otherwise("test").alias("split"), *keep)

    return parted(hashed.filter(F.col("_slice") != edge), F.col("_slice") < edge).unionByName(parted(ranked, F.col("pos") < rest))


def split_samples(sample_df: DataFrame, split_df: DataFrame) -> DataFrame:
    """The samples' features with their part; a split that carries the features needs no join."""
    if set(FEATURES) <= set(split_df.columns):
        return split_df
    return sample_df.join(split_df.select("file_id", "row_num", "split"), ["file_id", "row_num"])


def class_weights(split_df: DataFrame) -> DataFrame:
    """Balanced weights N / (k * n_label) from the train rows only."""
    train = split_df.filter(F.col("split") == "train")
    c = train.groupBy("next_state").agg(F.count(F.lit(1)).alias("n_train"))
    w = Window.partitionBy()
    big_n = F.sum("n_train").over(w)
    k = F.count(F.lit(1)).over(w)
    return c.select("next_state", "n_train", (big_n / (k * F.col("n_train"))).cast("double").alias("weight"))


def weights_for(train_rows: DataFrame, label: str = "next_state") -> DataFrame:
    """Attach balanced class weights computed from ``train_rows`` themselves."""
    counts = train_rows.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy()
    weights = counts.select(
        label, (F.sum("_n").over(w) / (F.count(F.lit(1)).over(w) * F.col("_n"))).cast("double").alias("weight")
    )
    return train_rows.join(F.broadcast(weights), label)


def stratified_folds(sample_df: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Unshuffled stratified folds: contiguous runs per label in history order."""
    counts = label_counts(sample_df)
    ranked = ordered_scan(
        sample_df.select("next_state", "id", *HISTORY_ORDER, "file_id"),
        ScanSpec(key="next_state", order=("id",) + HISTORY_ORDER, position=True),
    )
    count_map = F.create_map(*[x for k, v in sorted(counts.items()) for x in (F.lit(k), F.lit(v))])
    c = F.element_at(count_map, F.col("next_state"))
    fold = F.floor(F.col("pos") * n_folds / c).cast("int")
    return ranked.select("file_id", "row_num", "next_state", fold.alias("fold"))


def dataset_summary(labelled: DataFrame, sample_df: DataFrame, test_size: float = TEST_SIZE) -> DataFrame:
    """Headline sizes: rows, students, samples, features, targets, split sizes."""
    a = labelled.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_students"))
    b = sample_df.agg(F.count(F.lit(1)).alias("n_samples"), F.count_distinct("next_state").alias("n_targets"))
    n_test = F.ceil(F.round(F.col("n_samples") * F.lit(test_size), 9)).cast("long")
    one = F.lit(1).alias("_one")
    return a.select("*", one).join(b.select("*", one), "_one").select(
        "n_rows",
        "n_students",
        "n_samples",
        F.lit(N_FEATURES).cast("int").alias("n_features"),
        F.col("n_targets").cast("int").alias("n_targets"),
        (F.col("n_samples") - n_test).alias("n_train"),
        n_test.alias("n_test"),
    )


def persist_samples(sample_df: DataFrame) -> DataFrame:
    """Cut the samples' lineage once; several model jobs read them."""
    return reliable_checkpoint(sample_df)
