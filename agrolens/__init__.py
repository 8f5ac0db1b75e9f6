"""agrolens: agro-environmental analytics on Spark.

Turns raw crop reports, soil carbon, greenhouse-gas emissions, weather
stations, land cover and municipal boundaries into validated
municipality-by-year tables, audits and indicators.  Every job is a chain of
DataFrame operations that Spark plans and runs at cluster scale.
"""

__version__ = "0.1.0"
