"""encore: a Spark-native warehouse builder for music-streaming play logs.

The library turns a raw event log and a song catalogue into a checked star
schema (one play fact, users, songs, artists and time dimensions), with batch,
incremental and streaming loaders, data-quality checks and analytic reports.
Every step is a DataFrame transformation, so it runs on any Spark cluster.
"""

__version__ = "0.1.0"
