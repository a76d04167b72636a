"""DataFrame-to-DataFrame operators over typed telemetry."""
