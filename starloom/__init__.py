"""starloom: a Spark-native dimensional warehouse.

Integrates two unrelated order systems (a local grocery chain selling in BRL and an
export business selling in USD) plus public census and exchange-rate feeds into a
star schema: a holiday-aware calendar, seven conformed dimensions with type-2
history, three facts, three privacy-minimised data marts, audits of every layer and
business reports, customer segments and revenue forecasts.

Everything is expressed with the DataFrame API so that Catalyst and adaptive query
execution plan the physical work; see ``README.md`` for the layout.
"""

__version__ = "0.1.0"
