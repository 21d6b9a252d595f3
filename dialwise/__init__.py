"""dialwise: contactability scoring for outbound call centres on Apache Spark.

From a log of dial attempts the library computes answer-rate, recency and
fatigue metrics for every (client, phone) pair and every client, blends them
into a 0-100 score with an A-E grade, ranks each client's numbers, and builds
dial queues, interpretation bands, monitoring KPIs and ingestion jobs on top.
Every step is a DataFrame transformation, so Catalyst plans the whole job.
"""

from dialwise.config import ScoreConfig, DEFAULT_CONFIG, V3_0_CONFIG

__all__ = ["ScoreConfig", "DEFAULT_CONFIG", "V3_0_CONFIG"]
