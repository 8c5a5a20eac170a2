"""Spark jobs for a subscription video service.

Reports on viewing, revenue and the catalog; stored summaries; pricing and
recommendations; data-quality audits; bulk account changes; admission gates;
and Structured Streaming versions of the gates and running counts.
"""

from cinelytics.sources.tables import Tables

__all__ = ["Tables"]
