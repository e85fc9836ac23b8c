"""Naive pure-Python reference implementations of the query functions. Times are in microseconds."""

from itertools import accumulate, pairwise

SECOND = 1_000_000


def increase(points, eval_time, lookback):
    """Return the extrapolated increase of (time, value) pairs over the lookback window ending at ``eval_time``."""
    window = sorted(point for point in points if 0 <= eval_time - point[0] <= lookback)
    if len(window) < 2:
        return 0.0
    times, values = zip(*window, strict=True)
    raw_increase = sum(
        curr if curr < prev else curr - prev for prev, curr in pairwise(values)
    )
    duration = (times[-1] - times[0]) / SECOND
    if not duration:
        return raw_increase
    avg_interval = duration / (len(window) - 1)
    gaps = [
        (times[0] - eval_time + lookback) / SECOND,
        (eval_time - times[-1]) / SECOND,
    ]
    gaps = [gap if gap < 1.1 * avg_interval else avg_interval / 2 for gap in gaps]
    if values[0] >= 0 < raw_increase:
        gaps[0] = min(gaps[0], duration * values[0] / raw_increase)
    return raw_increase + raw_increase * sum(gaps) / duration


def quantile(q, bounds, bucket_counts, total_count):
    if not (total_count and 0 <= q <= 1):
        return 0.0
    estimates = (
        upper
        - (upper - lower)
        * ((cumulative_count - q * total_count) / count if count > 0 else 1)
        for lower, upper, count, cumulative_count in zip(
            [0.0, *bounds],
            bounds,
            bucket_counts,
            accumulate(bucket_counts),
            strict=False,
        )
        if cumulative_count >= q * total_count
    )
    return next(estimates, bounds[-1])
