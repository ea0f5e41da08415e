"""kessan: filing and share-price analytics on Spark.

The package turns landed disclosure feeds (daily filing lists, XBRL archives,
price histories, quote polls, news searches and the listed-company sheet) into
normalised statements, governance and accounting risk checks, a sector-neutral
multi-factor stock screen and the historical returns of its top picks.

Every operator is a DataFrame -> DataFrame function that works on all
companies and all dates at once; ``kessan.plans`` wires them into jobs that
store their stage tables once and read them back.
"""

__all__ = ["config", "schemas"]
