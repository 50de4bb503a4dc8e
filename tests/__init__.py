"""Test suite for the library. Tests that use the sample tables locate them via TEST_DATA_DIR."""
