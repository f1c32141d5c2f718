"""Reference SQL for DuckDB stating what the streaming counts hold once every file is processed.

Built from the batch statements in :mod:`afterhours.plans.reference_sql`: after
all files have arrived, a stream's current counts equal the batch counts.
"""

from __future__ import annotations

from afterhours import presets
from afterhours.plans.reference_sql import FIREARM_BY_DAY_PART, TRIPS_PARSED

# Monthly night firearm incidents, each record counted once.
NIGHT_FIREARM_STREAM_BY_MONTH = f"""SELECT date, n FROM ({FIREARM_BY_DAY_PART}) WHERE after_six = '{presets.NIGHT_LABEL}'"""

# Trips per start hour and start station, repeated rows each counted.
TRIP_STREAM_BY_HOUR = f"""SELECT date_trunc('hour', start_ts) AS interval60, start_station, count(*) AS n
FROM ({TRIPS_PARSED}) WHERE start_ts IS NOT NULL GROUP BY ALL"""
