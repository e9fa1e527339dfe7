"""Models trained on the RSVP feed. Each is evaluated on held-out data."""
