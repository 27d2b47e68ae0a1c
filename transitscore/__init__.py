"""Public-transport reliability analytics on Spark.

Timetable archives become raw and model tables and per-route static scores; realtime
prediction messages become drift windows; both blend into scored, explained and ranked
itineraries for stored journey-planner responses. Everything is DataFrame → DataFrame.
"""

__version__ = "0.1.0"
