"""Default durations and sizes of the leaderboard job.

These are the settings of the click-stream leaderboard: a 60 s window that
advances every 10 s, a +-20 s band for matching user records to views, a 10 s
watermark on each input and the ten best pages per gender.
"""

from datetime import timedelta

WINDOW = timedelta(seconds=60)
SLIDE = timedelta(seconds=10)
BAND_BEFORE = timedelta(seconds=20)
BAND_AFTER = timedelta(seconds=20)
WATERMARK = timedelta(seconds=10)
TOP_K = 10
# A longer time without a page view ends a visit.
SESSION_PAUSE = timedelta(minutes=30)
# Width of the time buckets that split one user's history across join tasks.
JOIN_BUCKET = timedelta(seconds=60)
# Relative standard deviation of the distinct-viewer estimate (HyperLogLog++).
APPROX_RSD = 0.05
TRIGGER = "1 minute"

PAGEVIEWS_TOPIC = "pageviews"
USERS_TOPIC = "users"
TOP_PAGES_TOPIC = "top_pages"
PROFILES_TOPIC = "profiles"


def micros(d: timedelta) -> int:
    """Duration in whole microseconds."""
    return (d.days * 86_400 + d.seconds) * 1_000_000 + d.microseconds


def interval_sql(d: timedelta) -> str:
    """Duration as a Spark SQL interval literal."""
    return f"INTERVAL {micros(d)} MICROSECONDS"
