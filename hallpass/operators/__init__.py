"""DataFrame-to-DataFrame operators of the event-operations domain."""
