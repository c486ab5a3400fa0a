"""Point-in-time features and forward-looking labels, computed per symbol in ``event_ts`` order."""
