from assayline.cli import main

main()
