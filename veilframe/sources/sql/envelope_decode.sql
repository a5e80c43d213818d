FROM ${decoded_persons}
