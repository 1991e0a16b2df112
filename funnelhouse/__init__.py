"""Build a sales warehouse on Spark from landed CRM API pages and change exports."""
