"""Plain Python, file-by-file reference implementations that share no code with the library."""

import inspect

from tests.brute_force import analytics, csv_jobs, json_jobs, workbook_jobs

REFERENCE_JOBS = {
    name: function
    for module in (csv_jobs, json_jobs, workbook_jobs, analytics)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
