"""Ingest raw feeds into the source tables.

Jobs that write rows start from the tables in ``source`` and persist their changes to ``output``.
Rerunning with the same ``output`` resumes from that state. Feeds are read from the ``inbox``
directory, which defaults to ``source``.
"""

from cratehouse.plans.intake.campaign_products import campaign_product_load
from cratehouse.plans.intake.catalog_edits import apply_catalog_edits
from cratehouse.plans.intake.catalog_replay import catalog_checked_load
from cratehouse.plans.intake.documents import (
    order_doc_headers,
    order_doc_lines,
    order_doc_validation,
    order_id_conflicts,
)
from cratehouse.plans.intake.initial_load import source_initial_load
from cratehouse.plans.intake.order_lines import (
    order_line_append,
    price_lines,
    union_line_batches,
)
from cratehouse.plans.intake.orders import order_ingest, order_refusal_reasons

__all__ = [
    "apply_catalog_edits",
    "campaign_product_load",
    "catalog_checked_load",
    "order_doc_headers",
    "order_doc_lines",
    "order_doc_validation",
    "order_id_conflicts",
    "order_ingest",
    "order_line_append",
    "order_refusal_reasons",
    "price_lines",
    "source_initial_load",
    "union_line_batches",
]
