"""Fit a single two-state hidden Markov model to many series at once.

Series are packed into segments of bounded length. Each segment is reduced to a 2 x 2 transfer
matrix from the preceding state to its last state. Forward-backward smoothing over a series'
matrices gives the posterior of each segment's boundary states, which is all a segment needs from
the others. Segmentation therefore does not affect the results.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from tickbars.operators.series import SeriesSpec
from tickbars.sources.scratch import materialize

MIN_VARIANCE = 1e-6

# Cap an observation's log-likelihood penalty against a state to prevent underflow.
_MAX_EMISSION_PENALTY = 300.0


@dataclass(frozen=True)
class TwoStateModel:
    """An HMM with low and high states, independent Gaussian features and tied variances."""

    transitions: np.ndarray
    means: np.ndarray
    variances: np.ndarray


def pack_segments(
    df: DataFrame, series: SeriesSpec, features: Sequence[str]
) -> DataFrame:
    """Pack each segment into its sorted ``rows`` and a flat array of feature ``values``.

    Features should be centred on zero. A null feature is treated as unobserved.
    """
    row_struct = F.struct(
        *series.order, *(name for name in df.columns if name not in series.order)
    )
    features_sql = ", ".join(f"coalesce(r.{name}, double('nan'))" for name in features)
    segments = series.segmented(df).groupBy(
        F.struct(*series.keys).alias("series"), "_segment"
    )
    packed = segments.agg(F.sort_array(F.collect_list(row_struct)).alias("rows"))
    values_sql = f"flatten(transform(rows, r -> array({features_sql}))) AS values"
    return materialize(
        packed.selectExpr("*", values_sql, "monotonically_increasing_id() AS id")
    )


def fit_two_states(
    segments: DataFrame, n_features: int, tolerance: float = 1e-4, max_steps: int = 500
) -> TwoStateModel:
    """Run Baum-Welch until the log-likelihood per observation changes by at most ``tolerance``."""
    model = TwoStateModel(
        transitions=np.array([[0.9, 0.1], [0.1, 0.9]]),
        means=np.outer([-0.5, 0.5], np.ones(n_features)),
        variances=np.full(n_features, 0.25),
    )
    prev_log_likelihood = -np.inf
    for _ in range(max_steps):
        totals = _expected_counts(segments, model)
        log_likelihood = totals[0]
        transition_counts = totals[1:5].reshape(2, 2) + model.transitions
        weights, sums, sum_squares = totals[5:].reshape(3, 2, n_features)
        if abs(log_likelihood - prev_log_likelihood) <= tolerance * max(
            weights.sum(), 1
        ):
            return model
        means = (sums + model.means) / (weights + 1)
        squared_deviations = (
            sum_squares - 2 * means * sums + weights * means**2
        ).sum(axis=0)
        variances = np.maximum(
            squared_deviations / np.maximum(weights.sum(axis=0), 1), MIN_VARIANCE
        )
        model = TwoStateModel(
            transition_counts / transition_counts.sum(axis=1, keepdims=True),
            means,
            variances,
        )
        prev_log_likelihood = log_likelihood
    raise RuntimeError(f"The hidden Markov model did not converge in {max_steps} steps")


def with_state_probabilities(segments: DataFrame, model: TwoStateModel) -> DataFrame:
    """Unpack the rows and add ``p_high``, the high state's probability given the whole series."""
    high_state = int(model.means.sum(axis=1).argmax())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, valid_mask, posteriors = _segment_transition_posteriors(batch, model)
            p_high = _unpad_lists(posteriors[..., high_state].sum(axis=2), valid_mask)
            yield pa.record_batch({"rows": batch["rows"], "p_high": p_high})

    schema = StructType([segments.schema["rows"]]).add(
        "p_high", ArrayType(DoubleType())
    )
    decoded = _with_boundary_probabilities(segments, model).mapInArrow(decode, schema)
    return decoded.selectExpr("inline(arrays_zip(rows, p_high))").select(
        "rows.*", "p_high"
    )


def _with_boundary_probabilities(
    segments: DataFrame, model: TwoStateModel
) -> DataFrame:
    """Add each segment's log-likelihood term (``likelihood``) and boundary posterior (``ends``)."""

    def compute_transfer_matrices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step_weights, log_scales = _step_weights(
                *_pad_lists(batch["values"], len(model.variances)), model
            )
            product = np.eye(2)
            for step_matrix in step_weights.swapaxes(0, 1):
                product = product @ step_matrix
                scales = product.sum(axis=(1, 2))
                product = product / scales[:, None, None]
                log_scales = log_scales + np.log(scales)
            transfers = np.column_stack([log_scales, product.reshape(-1, 4)])
            yield batch.drop_columns("values").append_column(
                "transfer", pa.array(list(transfers))
            )

    def smooth_boundaries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            transfers, valid_mask = _pad_lists(batch["transfers"], 5)
            step_weights = transfers[..., 1:].reshape(*valid_mask.shape, 2, 2)
            step_weights = np.where(
                valid_mask[..., None, None], step_weights, np.eye(2)
            )
            forward_probs, log_scales = _forward_filter(step_weights, np.full(2, 0.5))
            boundary_probs = _backward_smooth(
                step_weights, forward_probs, forward_probs[:, -1]
            )[valid_mask].reshape(-1, 4)
            log_likelihood = (log_scales + transfers[..., 0])[valid_mask]
            columns = {
                "id": batch["ids"].flatten(),
                "ends": list(boundary_probs),
                "likelihood": log_likelihood,
            }
            yield pa.record_batch(columns)

    keys = segments.select("series", "_segment", "id")
    schema = StructType(list(keys.schema)).add("transfer", ArrayType(DoubleType()))
    series_transfers = (
        segments.select(*keys.columns, "values")
        .mapInArrow(compute_transfer_matrices, schema)
        .groupBy("series")
        .agg(
            F.expr("sort_array(collect_list(struct(_segment, id, transfer))) AS chain")
        )
        .selectExpr("chain.id AS ids", "flatten(chain.transfer) AS transfers")
    )
    boundaries = series_transfers.mapInArrow(
        smooth_boundaries, "id bigint, ends array<double>, likelihood double"
    )
    return segments.join(boundaries, "id")


def _expected_counts(segments: DataFrame, model: TwoStateModel) -> np.ndarray:
    """Run the E-step and return its sufficient statistics as a flat array.

    The array holds the log-likelihood, the expected transition counts, and each state's weight,
    sum and sum of squares per feature.
    """

    def compute_batch_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, valid_mask, posteriors = _segment_transition_posteriors(
                batch, model
            )
            zero_filled = np.nan_to_num(values)
            powers = np.stack([~np.isnan(values), zero_filled, zero_filled**2])
            moments = np.einsum("stk,pstf->pkf", posteriors.sum(axis=2), powers)
            stats = (
                batch["likelihood"].to_numpy().sum(),
                posteriors[valid_mask].sum(axis=0),
                moments,
            )
            totals = np.concatenate(stats, axis=None)
            yield pa.record_batch({"slot": np.arange(len(totals)), "total": totals})

    inputs = _with_boundary_probabilities(segments, model).select(
        "values", "ends", "likelihood"
    )
    summed_stats = (
        inputs.mapInArrow(compute_batch_stats, "slot bigint, total double")
        .groupBy("slot")
        .sum("total")
    )
    totals = np.zeros(5 + 6 * len(model.variances))
    for index, total in summed_stats.collect():
        totals[index] = total
    return totals


def _segment_transition_posteriors(
    batch: pa.RecordBatch, model: TwoStateModel
) -> tuple[np.ndarray, ...]:
    """Return the padded values, their validity mask and the transition posteriors per time step."""
    values, valid_mask = _pad_lists(batch["values"], len(model.variances))
    step_weights, _ = _step_weights(values, valid_mask, model)
    boundary_probs = batch["ends"].flatten().to_numpy().reshape(-1, 2, 2)
    by_initial_state = (
        _backward_smooth(
            step_weights,
            _forward_filter(step_weights, one_hot)[0],
            boundary_probs[:, state],
        )
        for state, one_hot in enumerate(np.eye(2))
    )
    return values, valid_mask, sum(by_initial_state)


def _step_weights(
    values: np.ndarray, valid_mask: np.ndarray, model: TwoStateModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return scaled transition-emission weights per time step, and the log scale per segment."""
    squared_z_scores = (values[:, :, None] - model.means) ** 2 / model.variances
    emission_nll = (
        np.nansum(squared_z_scores + np.log(2 * np.pi * model.variances), axis=-1) / 2
    )
    min_nll = emission_nll.min(axis=-1, keepdims=True)
    step_weights = (
        model.transitions
        * np.exp(-np.minimum(emission_nll - min_nll, _MAX_EMISSION_PENALTY))[:, :, None]
    )
    return np.where(valid_mask[..., None, None], step_weights, np.eye(2)), -min_nll.sum(
        axis=(1, 2)
    )


def _forward_filter(
    step_weights: np.ndarray, initial_probs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial and per-step filtered state probabilities, and each step's log scale."""
    forward_probs = np.empty((len(step_weights), step_weights.shape[1] + 1, 2))
    scales = np.empty(step_weights.shape[:2])
    forward_probs[:, 0] = initial_probs
    for t in range(step_weights.shape[1]):
        weights = np.einsum("si,sij->sj", forward_probs[:, t], step_weights[:, t])
        scales[:, t] = weights.sum(axis=1)
        forward_probs[:, t + 1] = weights / scales[:, t, None]
    return forward_probs, np.log(scales)


def _backward_smooth(
    step_weights: np.ndarray, forward_probs: np.ndarray, end_probs: np.ndarray
) -> np.ndarray:
    """Return the transition posteriors at each step, given the final state probabilities."""
    posteriors = forward_probs[:, :-1, :, None] * step_weights
    posteriors /= np.maximum(
        posteriors.sum(axis=2, keepdims=True), np.finfo(float).tiny
    )
    for t in reversed(range(step_weights.shape[1])):
        posteriors[:, t] *= end_probs[:, None, :]
        end_probs = posteriors[:, t].sum(axis=2)
    return posteriors


def _pad_lists(lists: pa.ListArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a NaN-padded ``(list, time, width)`` array and a mask of its non-padding steps."""
    lengths = lists.value_lengths().to_numpy() // width
    valid_mask = np.arange(lengths.max()) < lengths[:, None]
    values = np.full((*valid_mask.shape, width), np.nan)
    values[valid_mask] = lists.flatten().to_numpy().reshape(-1, width)
    return values, valid_mask


def _unpad_lists(values: np.ndarray, valid_mask: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, valid_mask.sum(axis=1).cumsum()), values[valid_mask]
    )
