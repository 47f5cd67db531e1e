"""``DataFrame -> DataFrame`` building blocks of the daily jobs."""
