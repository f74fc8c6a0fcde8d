"""Library tests, using synthetic rows and the tables under ``TEST_DATA_DIR``."""
