"""diceforge: a Spark-native review-count recommender for table-top game rule systems.

Web pages of a shop are turned into review records, reviews into implicit
ratings (how many of a rule system's products a customer reviewed), and the
ratings feed three recommenders: item-item cosine filtering, alternating least
squares and a biased non-negative matrix factorization.  Every step is a
DataFrame job; see the README for the layout.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
