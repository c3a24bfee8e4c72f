"""Spark-native seller segmentation and scoring for a marketplace.

The package turns order, line, review and seller tables into per-seller
features, clusters eligible sellers, scores every seller's health, names the
clusters as business segments and answers the serving questions a partner
team asks of the result. Every operator is a ``DataFrame -> DataFrame``
function; ``selleratlas.plans`` composes them into jobs.
"""

from selleratlas.settings import Settings, DEFAULTS

__all__ = ["Settings", "DEFAULTS"]
