"""RSVP data sources: stored tables, captured files, the message broker and replays."""
