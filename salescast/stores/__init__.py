"""Model, scaler and forecast stores: current-row views and versioned writes."""
