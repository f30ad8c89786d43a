"""Streaming aggregations and alerts whose results are independent of arrival order."""
