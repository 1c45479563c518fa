"""tsforge: time-series feature engineering on Spark DataFrames.

Operators take DataFrames of many keyed series and return DataFrames:
22 summary features per series, lag and rolling features, sliding and
supervised windows, learned window embeddings, SHAP-based feature pruning,
and the classification, forecasting and anomaly-detection comparisons that
use them.
"""

__version__ = "0.1.0"
