"""PII detection and redaction using gradient-boosted trees over candidate spans.

Regex patterns generate overlapping candidate spans, the trees score each on its format and context,
and a calibrated threshold per PII kind selects among them. A span that matches a strict pattern and
passes validation is always selected. Detection and redaction are native Spark expressions over a
single text column, so they need no shuffle or Python UDF. Duplicate rows get identical results,
other columns are ignored, empty input gives empty output, and texts are never truncated.

Spark 4.1 cannot run a Python UDF that takes one of these expressions as an argument. Materialize
the result first, or use ``with_redactions``.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.values import nested_literal, let
from larder.llm.boosting import (
    BoostingConfig,
    Tree,
    fit_calibration,
    fit_trees,
    predict_margin,
)
from larder.llm.expressions import substring_from_blocks, split_into_blocks, prefix_scan
from larder.llm.pii_candidates import (
    FEATURE_NAMES,
    PII_KINDS,
    map_candidates,
    weak_label,
)
from larder.runtime import materialize

# Default limit on the number of distinct labelled feature vectors used to train the trees.
MAX_EXAMPLES = 50_000
# Texts are hashed into this many folds, and one fold is held out for calibration.
CALIBRATION_FOLDS = 4

# Histogram bin width for held-out margins. Leaf values are bounded, so the bin count is too.
_LOG_ODDS_BIN_WIDTH = 0.05


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees, a linear calibration of their margin, and a log-odds threshold per kind."""

    trees: list[Tree]
    slope: float
    shift: float
    thresholds: dict[str, float]


def fit_pii_model(
    docs: DataFrame,
    annotations: DataFrame | None = None,
    min_precision: float = 0.95,
    max_examples: int = MAX_EXAMPLES,
    settings: BoostingConfig = BoostingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> PiiModel:
    """Train a PII model on the candidate spans of all ``docs``.

    ``annotations`` must list every true span in these documents by id, ``kind``, ``start`` and
    ``end``. If omitted, checksums and context keywords weakly label some candidates, and the trees
    generalize to the rest. Each kind's threshold starts at probability 0.5 and is raised as needed
    to reach ``min_precision`` on the full held-out set. A kind with no positive examples gets no
    threshold, so only its ``is_certain`` spans are selected.
    """
    kind = F.col("features")[FEATURE_NAMES.index("kind")].alias("kind")
    sum_exprs = [F.sum(name).alias(name) for name in ("positives", "totals")]
    counts = materialize(
        _label_candidates(docs, annotations, id_column, text_column)
        .groupBy("features", "is_held_out")
        .agg(F.count_if("label").alias("positives"), F.count("label").alias("totals"))
    ).filter(F.col("totals") > 0)

    sample = (
        counts.filter("NOT is_held_out")
        .orderBy(F.xxhash64("features"))
        .limit(max_examples)
    )
    rows = [[*row.features, row.positives, row.totals] for row in sample.collect()]
    train_data = np.array(rows, int).reshape(-1, len(FEATURE_NAMES) + 2)
    trees = fit_trees(
        train_data[:, :-2], train_data[:, -2], train_data[:, -1], settings
    )

    bin_index = F.floor(
        predict_margin(trees, F.col("features")) / _LOG_ODDS_BIN_WIDTH
    ).alias("bin")
    histogram = (
        counts.filter("is_held_out").groupBy(kind, bin_index).agg(*sum_exprs).collect()
    )
    kinds, bins, positives, totals = np.array(sorted(histogram), int).reshape(-1, 4).T
    slope, shift = fit_calibration(
        (bins + 0.5) * _LOG_ODDS_BIN_WIDTH, positives, totals
    )

    upper_edges = slope * (bins + 1) * _LOG_ODDS_BIN_WIDTH + shift
    thresholds = {}
    for (kind_index,) in (
        counts.filter("positives > 0").select(kind).distinct().collect()
    ):
        mask = (kinds == kind_index) & (upper_edges > 0)
        thresholds[PII_KINDS[kind_index]] = _select_threshold(
            upper_edges[mask], positives[mask], totals[mask], min_precision
        )
    return PiiModel(trees, slope, shift, thresholds)


def find_spans(text: Column, model: PiiModel) -> Column:
    """Return PII spans as ``(kind, start, end, is_certain, probability)``, sorted by start and kind.

    Offsets are in code points, and ``end`` is exclusive. Spans with ``is_certain`` are always kept
    and may overlap. Any other span is dropped if a selected span contains it. Null or empty text
    has no spans.
    """
    thresholds = nested_literal(
        [model.thresholds.get(kind) for kind in PII_KINDS], "array<double>"
    )

    def score_candidate(span: Column, features: Column) -> Column:
        def apply_threshold(log_odds: Column) -> Column:
            scored = span.withField("probability", 1 / (1 + F.exp(-log_odds)))
            return F.when(
                span["is_certain"] | (log_odds >= thresholds[span["kind"]]), scored
            )

        return let(
            model.slope * predict_margin(model.trees, features) + model.shift,
            apply_threshold,
        )

    def with_kind_name(span: Column) -> Column:
        fields = (
            span[name].alias(name)
            for name in ("start", "end", "is_certain", "probability")
        )
        return F.struct(
            nested_literal(PII_KINDS, "array<string>")[span["kind"]].alias("kind"),
            *fields,
        )

    selected = F.filter(
        map_candidates(text, score_candidate), lambda span: span.isNotNull()
    )
    sorted_spans = _sort_spans(
        selected, lambda s: [s["start"], -s["end"], ~s["is_certain"], s["kind"]]
    )
    deduplicated = let(sorted_spans, _drop_covered_spans)
    return F.transform(
        _sort_spans(deduplicated, lambda span: [span["start"], span["kind"]]),
        with_kind_name,
    )


def redact(text: Column, model: PiiModel) -> Column:
    """Replace each span detected by ``find_spans`` with a tag such as ``[EMAIL]``.

    Overlapping spans are merged under the first span's tag. Null text and text with no spans are
    returned unchanged.
    """

    def replace_spans(spans: Column, max_ends: Column, blocks: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            tag = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            prefix = substring_from_blocks(blocks, prev_end, span["start"])
            return F.when(span["start"] >= prev_end, F.concat(prefix, tag))

        suffix = substring_from_blocks(
            blocks, F.element_at(max_ends, -1), F.length(text)
        )
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    def with_spans(spans: Column) -> Column:
        def with_max_ends(max_ends: Column) -> Column:
            return let(
                split_into_blocks(text),
                lambda blocks: replace_spans(spans, max_ends, blocks),
            )

        return F.when(
            F.size(spans) > 0, let(_running_max_end(spans), with_max_ends)
        ).otherwise(text)

    return let(find_spans(text, model), with_spans)


def with_redactions(
    docs: DataFrame, model: PiiModel, text_column: str = "text"
) -> DataFrame:
    """Apply ``redact`` to ``text_column`` in a separate plan node so Python UDFs can consume it."""
    # The explode is an optimizer barrier: Spark does not collapse projections across a generator.
    return docs.withColumn(
        text_column, F.explode_outer(F.array(redact(docs[text_column], model)))
    )


def _label_candidates(
    docs: DataFrame, annotations: DataFrame | None, id_column: str, text_column: str
) -> DataFrame:
    """Return one row per candidate with its ``features``, ``label`` and ``is_held_out`` flag."""

    def to_struct(span: Column, features: Column) -> Column:
        return F.struct(span.alias("span"), features.alias("features"))

    text = docs[text_column]
    is_held_out = F.pmod(F.xxhash64(text), F.lit(CALIBRATION_FOLDS)) == 0
    texts = docs.select(
        docs[id_column].alias("id"), is_held_out.alias("is_held_out"), text
    )
    candidates = texts.select(
        "id", "is_held_out", F.inline(map_candidates(text, to_struct))
    )
    if annotations is None:
        return candidates.withColumn(
            "label", weak_label(F.col("span"), F.col("features"))
        )

    kind = (
        F.array_position(nested_literal(PII_KINDS, "array<string>"), F.col("kind")) - 1
    )
    ground_truth = annotations.select(
        F.col(id_column).alias("id"), kind.alias("kind"), "start", "end"
    )
    spans = candidates.select("id", "is_held_out", "features", "span.*")
    labelled = spans.join(
        ground_truth.distinct().withColumn("label", F.lit(True)),
        ground_truth.columns,
        "left",
    )
    return labelled.fillna(False, "label")


def _select_threshold(
    upper_edges: np.ndarray,
    positives: np.ndarray,
    totals: np.ndarray,
    min_precision: float,
) -> float:
    """Return the lowest log-odds threshold >= 0 that meets ``min_precision``, given ascending bins."""
    first_bin = 0
    while positives[first_bin:].sum() < min_precision * totals[first_bin:].sum():
        first_bin += 1
    return float(upper_edges[first_bin - 1]) if first_bin else 0.0


def _sort_spans(spans: Column, key_fn: Callable[[Column], list[Column]]) -> Column:
    keyed = F.transform(spans, lambda span: F.struct(*key_fn(span), span.alias("span")))
    return F.sort_array(keyed)["span"]


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum of ``end`` over spans sorted by ``start``."""
    return prefix_scan(spans["end"], F.greatest)


def _drop_covered_spans(spans: Column) -> Column:
    def filter_spans(max_ends: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            return (
                span["is_certain"]
                | (index == 0)
                | (span["end"] > F.get(max_ends, index - 1))
            )

        return F.filter(spans, should_keep)

    return let(_running_max_end(spans), filter_spans)
