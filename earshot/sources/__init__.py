"""Reading inputs and word lists, storing tables, and publishing CSV and JSON."""
