SELECT * FROM kept_facts
