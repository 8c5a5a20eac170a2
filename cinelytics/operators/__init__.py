"""Domain operators: functions from a table bundle (and parameters) to DataFrames."""
