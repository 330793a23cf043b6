"""DataFrame operators shared across jobs. They contain no business logic."""
