"""DuckDB reference query for the output of the customer change stream."""

from tablewright.plans.customers_sql import MERGED_WITH_CHANGE_IDS

STREAM_CUSTOMER_UPSERTS = MERGED_WITH_CHANGE_IDS
