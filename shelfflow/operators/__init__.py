"""Generic DataFrame operators that the hold-shelf jobs are built from."""
