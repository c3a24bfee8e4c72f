"""Model and business parameters shared by every job."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Settings:
    seed: int = 42
    min_orders: int = 5
    n_clusters: int = 5
    k_candidates: tuple[int, ...] = tuple(range(2, 11))
    n_init: int = 20
    max_iter: int = 300
    stability_seeds: tuple[int, ...] = (1, 7, 21, 42, 99)
    dbscan_min_samples: int = 15
    eps_multipliers: tuple[float, ...] = (0.5, 0.75, 1.0, 1.25, 1.5)
    sensitivity_thresholds: tuple[int, ...] = (1, 2, 3, 5, 10, 15, 20)
    active_days: int = 90
    low_health_cutoff: float = 40.0
    top_n: int = 150
    sample_silhouette_size: int = 5000
    snapshot_lag_days: int = 180
    upsert_lag_days: int = 30
    # Seller features in business units, before any log transform.
    raw_features: tuple[str, ...] = (
        "total_revenue", "frequency", "recency_days", "avg_delay_days", "neg_review_rate", "cancel_rate",
    )
    # Candidate clustering features checked for redundancy by correlation.
    candidate_features: tuple[str, ...] = (
        "log_revenue", "log_frequency", "recency_days", "avg_delay_days", "neg_review_rate", "cancel_rate",
    )
    # Features used by K-Means: log_frequency is dropped as redundant with log_revenue.
    cluster_features: tuple[str, ...] = (
        "log_revenue", "recency_days", "avg_delay_days", "neg_review_rate", "cancel_rate",
    )
    # Health score weights; quality (delay, reviews, cancels) outweighs volume.
    health_weights: dict = field(default_factory=lambda: {
        "revenue": 0.20, "frequency": 0.10, "recency": 0.15, "delay": 0.20, "neg_review": 0.25, "cancel": 0.10,
    })


DEFAULTS = Settings()
