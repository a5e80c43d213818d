FROM stored_persons
