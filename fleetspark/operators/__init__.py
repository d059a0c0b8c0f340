"""DataFrame-to-DataFrame operators of the telemetry pipeline."""
