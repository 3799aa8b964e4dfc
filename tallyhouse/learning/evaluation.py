"""Evaluation metrics for predictions on held-out data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SCORE_BINS = 10_000


def evaluate_classifier(
    df: DataFrame, probability_col: str, label_col: str
) -> dict[str, float | None]:
    """Compute the row count, ROC AUC, mean predicted probability and observed positive rate.

    Probabilities are grouped into 10,000 bins to avoid a global sort. Rows in the same bin are
    treated as ties.
    """
    bins = (
        df.groupBy(F.floor(F.col(probability_col) * _SCORE_BINS).alias("bin"))
        .agg(
            F.count_if(label_col), F.count_if(~F.col(label_col)), F.sum(probability_col)
        )
        .collect()
    )
    positives = negatives = concordant_pairs = probability_sum = 0
    for _, bin_positives, bin_negatives, bin_probability_sum in sorted(bins):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
        probability_sum += bin_probability_sum
    count = positives + negatives
    total_pairs = positives * negatives
    return {
        "rows": count,
        "area_under_roc": concordant_pairs / total_pairs if total_pairs else None,
        "mean_probability": probability_sum / count if count else None,
        "share_true": positives / count if count else None,
    }
