"""betsentry: spotting high-risk play in betting event logs with Spark.

Raw customer events are split into bets, deposits, withdrawals, registrations
and risk flags, rolled up into daily activity and per-customer behavioural
features, summarised in reports, and fed to a gradient-boosted classifier
that is trained, tuned and applied in batch or as a stream.
"""

__version__ = "0.1.0"
