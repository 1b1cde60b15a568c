SELECT * FROM misplaced_facts
