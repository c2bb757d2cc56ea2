"""Gap detection, fault detection and reshaping for time series keyed by station and pollutant."""
