"""Multi-step jobs with side effects, such as loading exports into the ticket table."""
