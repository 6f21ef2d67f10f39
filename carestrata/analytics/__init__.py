"""Hospital, rural-urban and county reports, implemented as transformations of silver and gold DataFrames."""
