"""Generic DataFrame operators that contain no business logic and tolerate skewed keys."""
