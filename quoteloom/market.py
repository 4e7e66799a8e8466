"""Constants shared by the feeds, the stored tables and the dashboard."""

from datetime import timedelta

# Values of the `source` column. Cross rates derived at load time and those derived later
# from stored legs use different labels, and historical data contains both.
FOREX_SOURCE = "frankfurter"
CRYPTO_SOURCE = "coinbase"
TICK_SOURCE = "coinbase_stream"
LOADED_CROSS_SOURCE = "frankfurter_derived"
IMPLIED_CROSS_SOURCE = "derived_frankfurter"

# Forex documents use EUR as the base currency; crypto documents and ticks are quoted in USD.
FOREX_BASE = "EUR"
CRYPTO_QUOTE = "USD"

# The leg whose timestamp a cross rate takes when its two legs have different timestamps.
ANCHOR_PAIR = "EUR/USD"

# Pairs that operators spot-check after a load or a repair.
WATCHED_PAIRS = ("BTC/USD", "ETH/USD", "SOL/USD", "GBP/USD", "USD/JPY")

# Maximum length in characters of each stored text column.
TEXT_WIDTHS = {"currency_pair": 20, "pair": 20, "base": 10, "quote": 10, "source": 50}

# Lookback window for a tick's rolling mean.
MEAN_WINDOW = timedelta(seconds=60)
