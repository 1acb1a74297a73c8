"""salescast: per-product sales forecasting on Apache Spark.

The library reads raw sale lines or a typed point-of-sale export, rolls them
up to daily volume and revenue per product, fits a small regularised linear
model per product and measure in one distributed plan, scores date ranges,
measures error and keeps models, scalers and forecasts in versioned tables.

Every function takes and returns DataFrames; nothing is collected to the
driver. See README.md for the module map.
"""

from salescast.config import TrainParams, DEFAULT_PARAMS

__all__ = ["TrainParams", "DEFAULT_PARAMS"]
__version__ = "0.1.0"
