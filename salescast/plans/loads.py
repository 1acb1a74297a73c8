"""Models kept up to date load by load, without reading earlier transactions again.

The store keeps, per load, what it added to each product's months of sales (`salescast.operators.sale_months`). A new
load is summed up the same way, merged with the rows of the products it touches, and these products are retrained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.config import DEFAULT_PARAMS, TrainParams
from salescast.operators import sale_months, training
from salescast.stores import tables as st
from salescast.stores.versioned import VersionedStore


def load_fits(store: VersionedStore) -> DataFrame | None:
    """The models of every load so far: `load` and the columns of `training.train_wide`, per product it touched."""
    return store.append_table("load_fits")


def add_load(store: VersionedStore, load: str, transactions: DataFrame, params: TrainParams = DEFAULT_PARAMS) -> DataFrame:
    """Take in the `sku, day, amount` transactions of one load, and retrain the products sold in it.

    What the load adds, both models and the scaler of each product become one version of the store. A load that was
    taken in before changes nothing; one that stopped half-way can be repeated. Returns the load's models.
    """
    done = load_fits(store)
    if done is not None and not (own := done.where(F.col("load") == load)).isEmpty():
        return own
    v = store.next_version()
    new = store.write(v, "sale_months", sale_months.sale_months(transactions))
    earlier = store.append_table("sale_months")
    months = new
    if earlier is not None:
        touched = new.select("sku").distinct()
        months = sale_months.merged(earlier.join(touched, "sku", "left_semi").unionByName(new))
    fits = training.train_wide(sale_months.moments(months), params)
    fits = store.write(v, "load_fits", fits.select(F.lit(load).alias("load"), "*"))
    model_id, models_at = st.next_save(store.append_table("saved_models"), "model_id")
    scaler_id, scalers_at = st.next_save(store.append_table("saved_scalers"), "scaler_id")
    saved_at = max(models_at, scalers_at)
    store.write(v, "saved_models", st.model_rows(fits, params, saved_at, model_id))
    store.write(v, "saved_scalers", st.scaler_rows(fits, saved_at, scaler_id))
    store.commit(v)
    return fits
