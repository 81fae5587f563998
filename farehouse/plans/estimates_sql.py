"""DuckDB reference SQL for the hash-based sample, the only sample with a fixed set of expected rows."""

from farehouse.plans.common_sql import ROUTE_KEYS

KEYED_SAMPLE = f"""
    SELECT quote_id, {ROUTE_KEYS}, date_of_api_pull_key, quote_price, md5('123:' || quote_id) AS tag
    FROM quote_fact WHERE ('0x' || tag[:8])::BIGINT <= 429496729
"""
