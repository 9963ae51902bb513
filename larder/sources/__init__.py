"""Where data is read and written: input tables, the bronze folder and the warehouse."""
