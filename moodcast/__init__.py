"""moodcast: weather-aware music recommendation as Spark jobs.

Hourly weather payloads, daily chart files and fetched track pages become typed
tables; every station-day gets a weather context; the audio features of what each
market played in each context form a profile; and each requested day receives the
stored tracks nearest to that profile, or a reproducible random pick when the
context has no history. Every step is a DataFrame -> DataFrame function over any
number of days and markets.
"""

__version__ = "0.1.0"
