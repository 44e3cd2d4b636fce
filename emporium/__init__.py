"""Marketplace analytics on Spark.

Raw order, customer, product, seller, payment and review tables are typed and
deduplicated (bronze), cleaned and tied together by foreign keys (silver), and
aggregated into sales, customer, product, finance, logistics and executive marts
(gold), which are then published as typed serving tables and queried page by page.

Every step is a function from DataFrames to a DataFrame, so the same code runs as a
lazy query over the raw tables or as part of a job that writes each layer.
"""

from emporium.plans.layers import Layers
from emporium.session import build_session, work_dir

__all__ = ["Layers", "build_session", "work_dir"]
