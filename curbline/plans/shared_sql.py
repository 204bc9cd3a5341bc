"""Common table expressions (CTEs) shared across the SQL queries."""

from curbline.operators.cleaning import NUMERIC_TYPES
from curbline.schema import TRIP_COLUMNS


def export_time(column: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match({column}, '\d\d/\d\d/\d\d\d\d (0[1-9]|1[0-2]):\d\d:\d\d [AP]M')
        THEN try_strptime({column}, '%m/%d/%Y %I:%M:%S %p') END"""


def iso_time(column: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match({column}, '\d\d\d\d-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
        THEN try_cast({column} AS TIMESTAMP) END"""


def _cast_column(name: str) -> str:
    if name not in NUMERIC_TYPES:
        return name
    dtype = NUMERIC_TYPES[name].simpleString()
    pattern = r"-?\d+(\.\d+)?" if dtype == "double" else r"-?\d+"
    return f"CASE WHEN regexp_full_match({name}, '{pattern}') THEN try_cast({name} AS {dtype}) END"


def _extract_json_text(name: str) -> str:
    text_expr = f"(record ->> '{name}')"
    if not name.endswith("_location"):
        return text_expr
    longitude, latitude = (
        f"(record ->> '$.{name}.coordinates[{axis}]')" for axis in (0, 1)
    )
    return (
        f"coalesce('POINT (' || {longitude} || ' ' || {latitude} || ')', {text_expr})"
    )


_CSV_TEXT_COLUMNS = ", ".join(
    f"nullif(fields[{index}], '') AS {name}"
    for index, name in enumerate(TRIP_COLUMNS, start=1)
)
_JSON_TEXT_COLUMNS = ", ".join(
    f"{_extract_json_text(name)} AS {name}" for name in TRIP_COLUMNS
)
_TYPED_COLUMNS = ", ".join(f"{_cast_column(name)} AS {name}" for name in TRIP_COLUMNS)
_IS_CORRUPT = " OR ".join(
    f"({name} IS NOT NULL AND {_cast_column(name)} IS NULL)" for name in NUMERIC_TYPES
)

EXPORT_TIMES = f"""{export_time("trip_start_timestamp")} AS trip_start_timestamp,
    {export_time("trip_end_timestamp")} AS trip_end_timestamp"""

ISO_TIMES = f"""{iso_time("trip_start_timestamp")} AS trip_start_timestamp,
    {iso_time("trip_end_timestamp")} AS trip_end_timestamp"""

FILLED_AREAS = """coalesce(pickup_community_area, 0) AS pickup_community_area,
    coalesce(dropoff_community_area, 0) AS dropoff_community_area"""

IS_COMPLETE = """(company IS NOT NULL AND payment_type IS NOT NULL AND fare IS NOT NULL
    AND tips IS NOT NULL AND tolls IS NOT NULL AND extras IS NOT NULL)"""

IS_FAST = "(trip_seconds < 60 AND trip_miles > 10)"
IS_SLOW = "(trip_seconds > 3600 AND trip_miles < 1)"
LOCATIONS = "pickup_centroid_location, dropoff_centroid_location"

FACT_VALUES = """trip_start_timestamp, trip_end_timestamp, trip_miles, payment_type,
    COLUMNS('_centroid_(latitude|longitude)$'), COLUMNS('_community_area$'), trip_seconds"""

DETAIL_VALUES = """trip_start_timestamp, trip_end_timestamp, trip_miles, company,
    fare, tips, tolls, extras, payment_type"""

HISTORY = f"history AS (SELECT * REPLACE ({EXPORT_TIMES}) FROM taxi_trips)"
FEED = f"feed AS (SELECT * REPLACE ({ISO_TIMES}) FROM trip_feed)"

TRIPS = f"""{HISTORY},
trips AS (SELECT * REPLACE ({FILLED_AREAS}) FROM history WHERE {IS_COMPLETE})"""

UNIQUE_TRIPS = f"""{HISTORY},
unique_trips AS (SELECT DISTINCT * REPLACE ({FILLED_AREAS}) FROM history)"""

PAYMENTS = "payments AS (SELECT DISTINCT fare, tips, tolls, extras, payment_type FROM taxi_trips)"

CURRENT_TRIPS = f"""{HISTORY}, {FEED},
current_trips AS (
    SELECT * EXCLUDE (feed_seq, received_at, {LOCATIONS}), 'feed' AS source
    FROM feed WHERE feed_seq IN (SELECT max(feed_seq) FROM feed GROUP BY trip_id)
    UNION ALL
    SELECT DISTINCT * EXCLUDE ({LOCATIONS}), 'history'
    FROM history WHERE trip_id NOT IN (SELECT trip_id FROM feed)
)"""

CSV_LINES = f"""
split_lines AS (
    SELECT file_name, line_no, line, list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
    ) AS fields
    FROM trip_csv_lines
),
csv_lines AS (
    SELECT *, {_CSV_TEXT_COLUMNS},
        max(len(fields)) FILTER (line_no = 1) OVER (PARTITION BY file_name) AS header_width
    FROM split_lines
),
checked_lines AS (SELECT *, {_IS_CORRUPT} AS corrupt FROM csv_lines WHERE line_no > 1),
csv_records AS (
    SELECT file_name, {_TYPED_COLUMNS}, corrupt
    FROM checked_lines WHERE header_width = 23 AND len(fields) = 23
)"""

CSV_TRIPS = f"""{CSV_LINES},
trips AS (
    SELECT * REPLACE ({EXPORT_TIMES}, {FILLED_AREAS}) FROM csv_records WHERE {IS_COMPLETE}
)"""

JSON_RECORDS = f"""
json_objects AS (
    SELECT line_id, file_name, try_cast(line AS JSON) AS record
    FROM trip_json_lines WHERE json_type(record) = 'OBJECT'
),
json_records AS (
    SELECT line_id, file_name, {_TYPED_COLUMNS}
    FROM (SELECT line_id, file_name, {_JSON_TEXT_COLUMNS} FROM json_objects) WHERE trip_id IS NOT NULL
)"""

API_RECORDS = f"""
good_pages AS (
    SELECT * EXCLUDE (body), try_cast(body AS JSON) AS page
    FROM trip_api_pages WHERE http_status = 200 AND json_type(page) = 'ARRAY'
    QUALIFY response_id = min(response_id) OVER (PARTITION BY pull_id, page_offset)
),
page_elements AS (
    SELECT pull_id, page_offset, unnest(elements) AS record,
        (generate_subscripts(elements, 1) - 1)::INT AS record_index
    FROM (SELECT *, json_extract(page, '$[*]') AS elements FROM good_pages)
),
api_records AS (
    SELECT pull_id, page_offset, record_index, {_TYPED_COLUMNS}
    FROM (SELECT *, {_JSON_TEXT_COLUMNS} FROM page_elements WHERE json_type(record) = 'OBJECT')
)"""


def fleet_advice(group_col: str = "") -> str:
    """Build the fleet recommendation SQL for ``trips``, partitioned by ``group_col`` if given."""
    select_prefix, partition_clause = (
        (f"{group_col}, ", f"PARTITION BY {group_col}") if group_col else ("", "")
    )
    return f"""
SELECT *, CASE
    WHEN total_trips * count(*) OVER peers > sum(total_trips) OVER peers THEN 'Increase fleet'
    WHEN 5 * total_trips * count(*) OVER peers < 4 * sum(total_trips) OVER peers
        THEN 'Decrease fleet'
    ELSE 'Maintain fleet' END AS fleet_recommendation
FROM (
    SELECT {select_prefix}pickup_community_area, hour(trip_start_timestamp)::INT AS hour_of_day,
        count(*) AS total_trips
    FROM trips GROUP BY ALL
)
WINDOW peers AS ({partition_clause})"""
