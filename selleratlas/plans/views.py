"""The dashboard's views, each answered from one ``SellerBase``.

Given the sellers of a published build, no view reads a raw table or fits a model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from selleratlas.operators import segments as sg
from selleratlas.operators import serving as sv
from selleratlas.plans.context import PublishedSellers, SellerBase
from selleratlas.sources.artifacts import ArtifactStore

#: The text searched for unless another is given.
SEARCH = "aq"


def overview_kpis(b: SellerBase) -> DataFrame:
    return sv.overview_kpis(b.scored)


def segment_shares(b: SellerBase) -> DataFrame:
    return sv.segment_shares(b.segmented)


def segment_projection(b: SellerBase) -> DataFrame:
    return sv.segment_projection(b.segmented)


def segment_vs_market(b: SellerBase) -> DataFrame:
    return sv.segment_vs_market(b.segmented, b.bounds)


def segment_health_spread(b: SellerBase) -> DataFrame:
    return sv.segment_health_spread(b.segmented)


def low_health_tail(b: SellerBase) -> DataFrame:
    return sv.low_health_tail(b.segmented, b.settings.low_health_cutoff)


def segment_list(b: SellerBase) -> DataFrame:
    return sv.segment_list(b.segmented)


def seller_search(b: SellerBase, text: str = SEARCH, segment: str | None = None) -> DataFrame:
    # Segments need a fitted model; without a segment filter the scored sellers are enough.
    out = sv.seller_search(b.scored if segment is None else b.segmented, text, segment)
    return out.select("seller_id", "seller_state", "health_score", "n_matches", "is_fallback")


def top_sellers(b: SellerBase) -> DataFrame:
    return sv.top_sellers(b.segmented, b.settings.top_n)


def seller_card(b: SellerBase, seller: str | None = None) -> DataFrame:
    return sv.seller_card(b.segmented, sg.segment_dimension(b.spark), seller)


def seller_vs_segment(b: SellerBase) -> DataFrame:
    return sv.seller_vs_segment(b.segmented, b.bounds)


def seller_lookup(b: SellerBase, text: str = SEARCH, segment: str | None = None) -> DataFrame:
    found = sv.seller_search(b.segmented, text, segment)
    top = sv.top_sellers(b.segmented.join(found.select("seller_id", "n_matches", "is_fallback"), "seller_id"), b.settings.top_n)
    ranked = F.broadcast(top.select("seller_id", "rank"))  # top_n rows at most
    card = sv.seller_cards(b.segmented.join(ranked, "seller_id", "left_semi"), sg.segment_dimension(b.spark))
    axes = sv.seller_vs_segment(b.segmented, b.bounds).join(ranked, "seller_id")
    meta = found.select("seller_id", "n_matches", "is_fallback")
    return card.join(axes, "seller_id", "left").join(meta, "seller_id").select(
        "rank", "seller_id", "segment_key", "action_tag", "health_score", "health_tier", "axis", "value", "peer", "n_matches", "is_fallback"
    )


VIEWS = (
    overview_kpis, segment_shares, segment_projection, segment_vs_market, segment_health_spread, low_health_tail,
    segment_list, seller_search, top_sellers, seller_card, seller_vs_segment,
)


def write_views(store: ArtifactStore, build: str) -> DataFrame:
    """Write every view of one published build and count its rows: ``view``, ``n_rows``."""
    sellers, run = PublishedSellers(store, run_id=build), store.new_run()
    for view in VIEWS:
        store.write(run, f"view_{view.__name__}", view(sellers))
    store.commit(run)
    counts = [store.read(f"view_{v.__name__}", run_id=run).agg(F.count("*").alias("n_rows")).select(F.lit(v.__name__).alias("view"), "n_rows") for v in VIEWS]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out
