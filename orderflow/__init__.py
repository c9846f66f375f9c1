"""orderflow: futures market-data tables on Spark.

Raw trade prints and one-second bars become canonical, session-tagged
Parquet tables; those feed one-minute bars, footprints (buy and sell volume
at each price) and volume delta, either measured from trades or estimated
from bars; large prints are detected by fixed, percentile or z-score
thresholds; daily indicator sheets are cleaned into long series.  Every
operator is a DataFrame function, so one Spark job covers all instruments,
sessions and dates at once.
"""

from orderflow.session import prepare_session, shared_work_dir, fresh_dir

__all__ = ["prepare_session", "shared_work_dir", "fresh_dir"]
