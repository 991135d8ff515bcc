from gutlake.cli import main

main()
